SELECT record_id AS row_id, date, campaign, ad_group AS ad_set, impressions AS impr,
       clicks AS clk, cost AS spent_usd, conversions AS actions,
       utm_source, utm_medium, utm_campaign, fetched_at
FROM report_rows
WHERE source = 'facebook_ads'
