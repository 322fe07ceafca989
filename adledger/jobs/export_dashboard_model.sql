SELECT source, campaign,
       row_number() OVER (ORDER BY NOT was_known, source, campaign NULLS FIRST) AS campaign_key,
       if(was_known, campaign_key, NULL) AS earlier_key, * EXCLUDE (source, campaign, was_known)
FROM (SELECT source, campaign, count(*) AS fact_rows, min(date) AS first_date,
             max(date) AS last_date, CAST(sum(clicks) AS BIGINT) AS clicks,
             CAST(sum(cost_rub) AS DECIMAL(24, 2)) AS cost_rub,
             CAST(sum(revenue) AS DECIMAL(24, 2)) AS revenue,
             EXISTS (SELECT 1 FROM feed_rows AS f
                     WHERE f.source = m.source AND f.campaign IS NOT DISTINCT FROM m.campaign
                       AND loaded_at < TIMESTAMP '2025-06-01') AS was_known
      FROM staged_marts AS m
      WHERE stage = 'stored'
      GROUP BY source, campaign)
