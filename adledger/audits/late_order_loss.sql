SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, utm_source, count(*) AS order_rows,
       CAST(coalesce(sum(order_amount_rub), 0) AS DECIMAL(24, 2)) AS revenue,
       count(*) FILTER (delay > 7) AS late_rows,
       CAST(coalesce(sum(order_amount_rub) FILTER (delay > 7), 0) AS DECIMAL(24, 2))
           AS late_revenue,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS days_for_99,
       max(delay) AS max_delay
FROM (SELECT *, CAST(CAST(received_at AS DATE) - order_date AS INTEGER) AS delay
      FROM crm_orders_data
      WHERE order_date IS NOT NULL)
GROUP BY month, utm_source
