WITH touches AS (
    SELECT customer_id, order_date, first(utm_source ORDER BY received_at DESC, utm_source) AS via
    FROM tagged_orders
    WHERE is_paid
    GROUP BY ALL
),
credits AS (
    SELECT o.customer_id, o.order_date, arg_max(via, t.order_date) AS via,
           max(t.order_date) AS touched
    FROM (SELECT DISTINCT customer_id, order_date FROM crm_orders_data) AS o
    JOIN touches AS t
        ON t.customer_id = o.customer_id AND o.order_date - t.order_date BETWEEN 1 AND 30
    GROUP BY ALL
)
SELECT order_id, customer_id, order_date, order_amount_rub, utm_source,
       if(is_paid, utm_source, via) AS credited_source,
       if(is_paid, order_date, touched) AS touch_date
FROM tagged_orders LEFT JOIN credits USING (customer_id, order_date)
