SELECT order_id, order_date, order_amount_rub, product_category, utm_source, is_paid,
       tag AS attributed_campaign
FROM tagged_orders
