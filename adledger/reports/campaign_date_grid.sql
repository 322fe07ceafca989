SELECT g.week_start, g.source, g.campaign, g.ad_group, count(date) AS days_reported,
       CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(cost_rub), 0) AS DECIMAL(28, 6)) AS cost_rub
FROM (SELECT *, DATE '2024-01-01' + 7 * CAST(unnest(range(79)) AS INTEGER) AS week_start
      FROM (SELECT DISTINCT source, campaign, ad_group FROM ads)) AS g
LEFT JOIN ads AS a
    ON CAST(date_trunc('week', a.date) AS DATE) = g.week_start AND a.source = g.source
       AND a.campaign IS NOT DISTINCT FROM g.campaign
       AND a.ad_group IS NOT DISTINCT FROM g.ad_group
GROUP BY ALL
