WITH batch AS (
    SELECT * EXCLUDE (line_id) FROM exported_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) = 1
),
both_sales AS (
    SELECT is_new, order_date AS date, utm_source, utm_medium,
           CASE WHEN coalesce(utm_source, '') NOT IN ('google', 'yandex', 'facebook') THEN NULL
                WHEN regexp_matches(product_category, '[sS][oO][lL][aA][rR]') THEN 'brand_solar'
                WHEN regexp_matches(product_category, '[sS][mM][aA][rR][tT]') THEN 'brand_smarthome'
                WHEN regexp_matches(product_category, '[hH][eE][aA][tT][iI][nN][gG]')
                    THEN 'brand_heating'
           END AS tag,
           count(order_id) AS n, sum(order_amount_rub) AS amount,
           count(DISTINCT customer_id) AS buyers
    FROM (SELECT false AS is_new, * FROM crm_orders_data
          UNION ALL BY NAME
          SELECT true AS is_new, * FROM crm_orders_data ANTI JOIN batch USING (order_id)
          UNION ALL BY NAME
          SELECT true AS is_new, * FROM batch)
    GROUP BY ALL
),
credits AS (
    SELECT 'crm_sales_aggregated' AS table_name, date, utm_source AS source, utm_medium AS medium,
           tag AS campaign, false AS has_ad, is_new, n, amount, buyers
    FROM both_sales
    UNION ALL
    SELECT 'marketing_ads_crm_daily', date, source, NULL, campaign, true, is_new, n, amount, buyers
    FROM (SELECT DISTINCT date, source, campaign, utm_source, utm_campaign AS tag FROM ads)
    JOIN both_sales USING (date, utm_source, tag)
)
SELECT table_name, date, source, medium, campaign,
       CASE WHEN has_ad THEN 'updated' WHEN bool_and(is_new) THEN 'inserted'
            WHEN bool_or(is_new) THEN 'updated' ELSE 'deleted' END AS change,
       CAST(sum(n) FILTER (NOT is_new) AS BIGINT) AS old_orders,
       CAST(sum(n) FILTER (is_new) AS BIGINT) AS orders,
       CAST(sum(amount) FILTER (NOT is_new) AS DECIMAL(24, 2)) AS old_revenue,
       CAST(sum(amount) FILTER (is_new) AS DECIMAL(24, 2)) AS revenue,
       CAST(sum(buyers) FILTER (NOT is_new) AS BIGINT) AS old_customers,
       CAST(sum(buyers) FILTER (is_new) AS BIGINT) AS customers
FROM credits
GROUP BY table_name, date, source, medium, campaign, has_ad
HAVING (old_orders, old_revenue, old_customers) IS DISTINCT FROM (orders, revenue, customers)
