SELECT table_name, count(present) AS row_count, count(present) - count(day) AS null_dates,
       min(day) AS first_date, max(day) AS last_date,
       CAST(max(day) - min(day) + 1 - count(DISTINCT day) AS INTEGER) AS missing_days,
       CAST(DATE '2025-06-30' - max(day) AS INTEGER) AS days_behind
FROM (SELECT unnest(['google_ads_data', 'yandex_direct_data', 'fb_ads_data', 'crm_orders_data'])
             AS table_name)
LEFT JOIN (SELECT if(source = 'facebook_ads', 'fb_ads', source) || '_data' AS table_name,
                  date AS day, true AS present
           FROM feed_rows
           UNION ALL
           SELECT 'crm_orders_data', order_date, true FROM crm_orders_data) USING (table_name)
GROUP BY table_name
