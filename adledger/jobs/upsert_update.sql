WITH batch AS (
    SELECT newest_reports.*
    FROM newest_reports JOIN cursors USING (source)
    WHERE source = 'facebook_ads'
      AND date BETWEEN coalesce(last_date - 6, start_date) AND DATE '2025-06-30'
)
SELECT t.row_id, b.date, b.campaign, b.ad_group AS ad_set, b.impressions AS impr, b.clicks AS clk,
       b.cost AS spent_usd, b.conversions AS actions, t.ctr,
       b.utm_source, b.utm_medium, b.utm_campaign, t.placement
FROM batch AS b
LEFT JOIN fb_ads_data AS t
    ON t.date = b.date AND t.campaign IS NOT DISTINCT FROM b.campaign
       AND t.ad_set IS NOT DISTINCT FROM b.ad_group
UNION ALL
SELECT row_id, date, campaign, ad_set, impr, clk, spent_usd, actions, ctr,
       utm_source, utm_medium, utm_campaign, placement
FROM fb_ads_data AS t
ANTI JOIN batch AS b
    ON t.date = b.date AND t.campaign IS NOT DISTINCT FROM b.campaign
       AND t.ad_set IS NOT DISTINCT FROM b.ad_group
