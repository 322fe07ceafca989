SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, utm_source, count(*) AS order_rows,
       CAST(sum(amount) AS DECIMAL(24, 2)) AS revenue, count(*) FILTER (is_current) AS net_orders,
       CAST(sum(if(is_current, amount, 0)) AS DECIMAL(24, 2)) AS net_revenue,
       CAST(sum(if(is_current, 0, amount)) AS DECIMAL(24, 2)) AS overstated_revenue
FROM (SELECT *, coalesce(order_amount_rub, 0) AS amount,
             order_id IS NULL OR row_number() OVER (
                 PARTITION BY order_id
                 ORDER BY received_at DESC, customer_id DESC, order_date DESC,
                          order_amount_rub DESC, product_category DESC, utm_source DESC
             ) = 1 AS is_current
      FROM crm_orders_data)
GROUP BY ALL
