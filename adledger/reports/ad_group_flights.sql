WITH active AS (
    SELECT *,
           date - lag(date) OVER (PARTITION BY source, campaign, ad_group ORDER BY date) - 1 AS gap
    FROM ads
    WHERE date IS NOT NULL AND impressions > 0
)
SELECT source, campaign, ad_group, min(date) AS start_date, max(date) AS end_date,
       CAST(count(*) AS INTEGER) AS days, CAST(sum(cost_rub) AS DECIMAL(28, 6)) AS cost_rub,
       CAST(nullif(max(gap), 0) AS INTEGER) AS pause_days
FROM (SELECT *, count(nullif(gap, 0)) OVER (
          PARTITION BY source, campaign, ad_group ORDER BY date) AS flight
      FROM active)
GROUP BY source, campaign, ad_group, flight
