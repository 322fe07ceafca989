SELECT source, date, campaign, ad_group, count(*) AS copies,
       count(DISTINCT row(impressions, clicks, cost, conversions,
                          utm_source, utm_medium, utm_campaign)) AS versions,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM feed_rows
GROUP BY source, date, campaign, ad_group
HAVING count(*) > 1
