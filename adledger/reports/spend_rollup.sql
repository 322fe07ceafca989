SELECT CASE grouping(source, campaign, ad_group)
           WHEN 0 THEN 'ad_group' WHEN 1 THEN 'campaign' WHEN 3 THEN 'source' ELSE 'total'
       END AS level,
       source, campaign, ad_group, count(*) AS ad_days,
       CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
       CAST(sum(cost_rub) AS DECIMAL(28, 6)) AS cost_rub,
       CAST(sum(conversions) AS DECIMAL(28, 6)) AS conversions
FROM ads
GROUP BY ROLLUP (source, campaign, ad_group)
