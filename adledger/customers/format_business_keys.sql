SELECT order_id, customer_id, order_date, received_at,
       'ORD_' || strftime(order_date, '%Y%m%d') || '_' || (row_number() OVER (
           PARTITION BY order_date
           ORDER BY received_at, order_id NULLS LAST, customer_id NULLS LAST) - 1) AS order_key,
       'CUST_' || nullif(regexp_extract(customer_id, '[0-9]+'), '') AS customer_key
FROM crm_orders_data
