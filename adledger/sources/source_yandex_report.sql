SELECT record_id AS row_id, date, campaign AS campaign_title, ad_group AS banner_group,
       impressions AS shows, clicks AS clicks_count, cost AS spend_rub, conversions AS leads,
       utm_source, utm_medium, utm_campaign, fetched_at
FROM report_rows
WHERE source = 'yandex_direct'
