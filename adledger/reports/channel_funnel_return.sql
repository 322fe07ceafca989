SELECT *, CAST(revenue AS DOUBLE) / nullif(cost_rub, 0) AS roas,
       CAST(revenue - cost_rub AS DOUBLE) / nullif(cost_rub, 0) AS romi,
       CAST(cost_rub AS DOUBLE) / nullif(orders, 0) AS cost_per_order
FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS month, channel,
             CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
             CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
             CAST(coalesce(sum(conversions), 0) AS DECIMAL(28, 6)) AS conversions,
             CAST(coalesce(sum(cost_rub), 0) AS DECIMAL(28, 6)) AS cost_rub,
             count(order_id) AS orders, count(DISTINCT customer_id) AS customers,
             CAST(coalesce(sum(order_amount_rub), 0) AS DECIMAL(24, 2)) AS revenue
      FROM (SELECT * FROM ads
            UNION ALL BY NAME
            SELECT *, order_date AS date, utm_source AS channel FROM tagged_orders WHERE is_paid)
      WHERE date IS NOT NULL
      GROUP BY ALL)
