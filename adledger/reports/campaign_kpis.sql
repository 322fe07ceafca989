SELECT *, clicks / nullif(impressions, 0) AS ctr,
       CAST(cost_rub AS DOUBLE) / nullif(clicks, 0) AS cpc,
       CAST(cost_rub AS DOUBLE) * 1000 / nullif(impressions, 0) AS cpm,
       CAST(conversions AS DOUBLE) / nullif(clicks, 0) AS conversion_rate,
       CAST(cost_rub AS DOUBLE) / nullif(conversions, 0) AS cpa
FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS month, source, campaign,
             CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
             CAST(sum(cost_rub) AS DECIMAL(28, 6)) AS cost_rub,
             CAST(sum(conversions) AS DECIMAL(28, 6)) AS conversions
      FROM ads
      WHERE date IS NOT NULL
      GROUP BY ALL)
