WITH pulls AS (
    SELECT *, row_number() OVER (
        PARTITION BY source, date, campaign, ad_group ORDER BY record_id, position) AS pull
    FROM report_rows
)
SELECT n.source, CAST(CAST(n.fetched_at AS DATE) - n.date AS INTEGER) AS age_days,
       count(*) AS repulls,
       count(*) FILTER (n.impressions IS DISTINCT FROM o.impressions
                        OR n.clicks IS DISTINCT FROM o.clicks OR n.cost IS DISTINCT FROM o.cost
                        OR n.conversions IS DISTINCT FROM o.conversions) AS changed,
       CAST(sum(coalesce(n.clicks, 0)) - sum(coalesce(o.clicks, 0)) AS BIGINT) AS clicks_change,
       CAST(sum(coalesce(n.cost, 0)) - sum(coalesce(o.cost, 0)) AS DECIMAL(28, 6)) AS cost_change,
       CAST(sum(coalesce(n.conversions, 0)) - sum(coalesce(o.conversions, 0)) AS DECIMAL(28, 6))
           AS conversions_change
FROM pulls AS n
JOIN pulls AS o
    ON o.pull = n.pull - 1 AND o.source = n.source AND o.date = n.date
       AND o.campaign IS NOT DISTINCT FROM n.campaign
       AND o.ad_group IS NOT DISTINCT FROM n.ad_group
GROUP BY ALL
