WITH amounts AS (
    SELECT date AS day, utm_source, utm_campaign, sum(cost_rub) AS cost, NULL AS revenue
    FROM ads GROUP BY ALL
    UNION ALL
    SELECT order_date, utm_source, tag, NULL, sum(order_amount_rub) FROM tagged_orders GROUP BY ALL
),
grid AS (
    SELECT *, DATE '2024-01-01' + CAST(unnest(range(547)) AS INTEGER) AS date
    FROM (SELECT *, unnest(['brand_solar', 'brand_smarthome', 'brand_heating']) AS utm_campaign
          FROM (SELECT unnest(['google', 'yandex', 'facebook']) AS utm_source))
)
SELECT date, g.utm_source, g.utm_campaign,
       CAST(coalesce(sum(cost) FILTER (day > date - 7), 0) AS DECIMAL(28, 6)) AS cost_7d,
       CAST(coalesce(sum(revenue) FILTER (day > date - 7), 0) AS DECIMAL(24, 2)) AS revenue_7d,
       CAST(revenue_7d AS DOUBLE) / nullif(cost_7d, 0) AS roas_7d,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(28, 6)) AS cost_28d,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(24, 2)) AS revenue_28d,
       CAST(revenue_28d AS DOUBLE) / nullif(cost_28d, 0) AS roas_28d
FROM grid AS g
LEFT JOIN amounts AS a
    ON a.utm_source = g.utm_source AND a.utm_campaign = g.utm_campaign
       AND day BETWEEN date - 27 AND date
GROUP BY date, g.utm_source, g.utm_campaign
