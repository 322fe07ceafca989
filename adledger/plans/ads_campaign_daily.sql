SELECT date, source, campaign, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(cost_rub) AS DECIMAL(28, 6)) AS cost_rub,
       CAST(sum(conversions) AS DECIMAL(28, 6)) AS conversions
FROM ads
GROUP BY date, source, campaign
