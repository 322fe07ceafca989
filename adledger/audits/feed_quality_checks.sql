SELECT source, date, count(*) AS row_count,
       count(*) FILTER (date IS NULL OR campaign IS NULL OR ad_group IS NULL) AS null_key,
       count(*) FILTER (impressions IS NULL OR clicks IS NULL OR cost IS NULL
                        OR conversions IS NULL) AS null_metric,
       count(*) FILTER (impressions < 0 OR clicks < 0 OR cost < 0 OR conversions < 0)
           AS negative_metric,
       count(*) FILTER (clicks > impressions) AS clicks_over_impressions,
       count(*) FILTER (utm_source IS DISTINCT FROM channel) AS wrong_channel,
       count(*) FILTER (coalesce(utm_campaign, '') = '') AS untagged
FROM feed_rows
GROUP BY source, date
