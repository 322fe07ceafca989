SELECT date, campaign AS campaign_title, ad_group AS banner_group, impressions AS shows,
       clicks AS clicks_count, cost AS spend_rub, conversions AS leads,
       utm_source, utm_medium, utm_campaign, slot AS device_type
FROM (SELECT * FROM ads UNION ALL BY NAME SELECT * FROM newest_reports)
WHERE source = 'yandex_direct'
QUALIFY row_number() OVER (PARTITION BY date, campaign, ad_group ORDER BY record_id NULLS LAST) = 1
