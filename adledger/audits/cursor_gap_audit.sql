SELECT r.source, r.date, r.campaign, r.ad_group,
       if(s.source IS NULL, 'missing', 'stale') AS problem,
       s.clicks AS stored_clicks, r.clicks AS reported_clicks,
       s.cost AS stored_cost, r.cost AS reported_cost,
       s.conversions AS stored_conversions, r.conversions AS reported_conversions
FROM newest_reports AS r
JOIN cursors AS c ON c.source = r.source AND r.date <= c.last_date
LEFT JOIN ads AS s
    ON s.source = r.source AND s.date = r.date AND s.campaign IS NOT DISTINCT FROM r.campaign
       AND s.ad_group IS NOT DISTINCT FROM r.ad_group
WHERE s.source IS NULL OR s.impressions IS DISTINCT FROM r.impressions
   OR s.clicks IS DISTINCT FROM r.clicks OR s.cost IS DISTINCT FROM r.cost
   OR s.conversions IS DISTINCT FROM r.conversions
