SELECT source, date, campaign, ad_group, impressions, clicks, cost, conversions,
       utm_source, utm_medium, utm_campaign
FROM newest_reports
WHERE date BETWEEN DATE '2025-06-30' - 30 AND DATE '2025-06-30'
