WITH texts AS (
    SELECT field, spelling
    FROM feed_rows
    UNPIVOT (spelling FOR field IN (campaign, ad_group, utm_source, utm_medium, utm_campaign))
    UNION ALL
    SELECT field, spelling
    FROM crm_orders_data
    UNPIVOT (spelling FOR field IN (customer_id, utm_source, utm_medium, utm_campaign))
)
SELECT *, first_value(spelling) OVER variants AS usual_spelling,
       first_value(row_count) OVER variants AS usual_row_count
FROM (SELECT field, spelling, count(*) AS row_count FROM texts GROUP BY ALL)
WINDOW variants AS (
    PARTITION BY field, lower(trim(spelling, ' ')) ORDER BY row_count DESC, spelling)
QUALIFY spelling <> usual_spelling
