SELECT month, source,
       CAST(row_number() OVER (PARTITION BY month, source
                               ORDER BY conversions DESC, cost_rub, campaign) AS INTEGER) AS rank,
       campaign, conversions, cost_rub,
       CAST(cost_rub AS DOUBLE) / nullif(sum(cost_rub) OVER (PARTITION BY month, source), 0)
           AS cost_share
FROM (SELECT CAST(date_trunc('month', date) AS DATE) AS month, source, campaign,
             CAST(coalesce(sum(conversions), 0) AS DECIMAL(28, 6)) AS conversions,
             CAST(coalesce(sum(cost_rub), 0) AS DECIMAL(28, 6)) AS cost_rub
      FROM ads
      WHERE date IS NOT NULL AND campaign IS NOT NULL
      GROUP BY ALL)
QUALIFY rank <= 10
