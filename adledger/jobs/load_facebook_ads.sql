SELECT date, campaign, ad_set, impr, clk, spent_usd, actions, ctr,
       utm_source, utm_medium, utm_campaign, placement
FROM fb_ads_data
UNION ALL
SELECT date, campaign, ad_group, impressions, clicks, cost, conversions, NULL,
       utm_source, utm_medium, utm_campaign, NULL
FROM pending_rows
WHERE source = 'facebook_ads'
