SELECT date, campaign_title, banner_group, shows, clicks_count, spend_rub, leads,
       utm_source, utm_medium, utm_campaign, device_type
FROM yandex_direct_data
UNION ALL
SELECT date, campaign, ad_group, impressions, clicks, cost, conversions,
       utm_source, utm_medium, utm_campaign, NULL
FROM pending_rows
WHERE source = 'yandex_direct'
