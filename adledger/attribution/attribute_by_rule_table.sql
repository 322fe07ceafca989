WITH categories AS (
    SELECT product_category, arg_min(utm_campaign, priority) AS rule_tag
    FROM (SELECT DISTINCT product_category FROM crm_orders_data)
    JOIN campaign_rules ON contains(lower(product_category), lower(keyword))
    GROUP BY ALL
)
SELECT order_date AS date, utm_source, if(is_paid, rule_tag, NULL) AS utm_campaign,
       count(order_id) AS orders, CAST(sum(order_amount_rub) AS DECIMAL(24, 2)) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM tagged_orders LEFT JOIN categories USING (product_category)
GROUP BY ALL
