SELECT date, campaign_name, ad_group_name, impressions, clicks, cost_usd, conversions,
       utm_source, utm_medium, utm_campaign, device
FROM google_ads_data
UNION ALL
SELECT date, campaign, ad_group, impressions, clicks, cost, conversions,
       utm_source, utm_medium, utm_campaign, NULL
FROM pending_rows
WHERE source = 'google_ads'
