SELECT date, campaign, ad_group, source, impressions, clicks, cost_rub, conversions,
       utm_source, utm_medium, utm_campaign
FROM ads
