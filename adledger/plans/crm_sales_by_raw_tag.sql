SELECT order_date AS date, utm_source, utm_medium, o.utm_campaign AS raw_campaign,
       first(tag ORDER BY order_id NULLS LAST, product_category NULLS LAST) AS utm_campaign,
       count(order_id) AS orders, CAST(sum(order_amount_rub) AS DECIMAL(24, 2)) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM tagged_orders AS o
GROUP BY order_date, utm_source, utm_medium, o.utm_campaign
