SELECT grain, CAST(period AS DATE) AS period_start, utm_source,
       count(DISTINCT customer_id) AS customers, count(order_id) AS orders
FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain,
             unnest([date_trunc('day', order_date), date_trunc('week', order_date),
                     date_trunc('month', order_date), NULL]) AS period
      FROM crm_orders_data
      WHERE order_date IS NOT NULL)
GROUP BY ALL
