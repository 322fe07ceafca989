WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY source, campaign, ad_group ORDER BY date)
           - row_number() OVER (
               PARTITION BY source, campaign, ad_group, utm_source, utm_medium, utm_campaign
               ORDER BY date) AS stretch
    FROM ads
    WHERE date IS NOT NULL
)
SELECT source, campaign, ad_group, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY source, campaign, ad_group ORDER BY min(date))
           AS valid_to,
       utm_source, utm_medium, utm_campaign, count(*) AS days_reported
FROM numbered
GROUP BY source, campaign, ad_group, utm_source, utm_medium, utm_campaign, stretch
