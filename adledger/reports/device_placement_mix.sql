WITH newest AS (
    SELECT * FROM (
        SELECT * REPLACE (coalesce(nullif(lower(trim(slot, ' ')), ''), 'unknown') AS slot)
        FROM feed_rows
        WHERE date IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY date, source, campaign, ad_group, slot ORDER BY row_id DESC) = 1
),
slots AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, source, slot,
           CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
           CAST(coalesce(sum(cost) * min(rub_per_unit), 0) AS DECIMAL(28, 6)) AS cost_rub,
           CAST(coalesce(sum(conversions), 0) AS DECIMAL(28, 6)) AS conversions
    FROM newest
    GROUP BY ALL
)
SELECT *,
       CAST(cost_rub AS DOUBLE) / nullif(sum(cost_rub) OVER (PARTITION BY month, source), 0)
           AS cost_share,
       CAST(cost_rub AS DOUBLE) / nullif(conversions, 0) AS cpa
FROM slots
