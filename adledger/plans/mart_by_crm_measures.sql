SELECT date, source, campaign, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(round(sum(cost_rub), 2) AS DECIMAL(24, 2)) AS cost_rub,
       CAST(sum(conversions) AS DECIMAL(28, 6)) AS conversions, orders, revenue, customers
FROM ads LEFT JOIN sales USING (date, utm_source, utm_campaign)
WHERE date >= DATE '2025-06-24' - 7
GROUP BY date, source, campaign, orders, revenue, customers
