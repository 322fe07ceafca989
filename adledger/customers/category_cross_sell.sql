WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS buyers
    FROM (SELECT DISTINCT customer_id, lower(trim(product_category, ' ')) AS category
          FROM crm_orders_data)
    WHERE customer_id IS NOT NULL AND category <> ''
)
SELECT a.category AS category_a, b.category AS category_b, a.buyers AS customers_a,
       b.buyers AS customers_b, count(*) AS customers_both,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.buyers * b.buyers) AS lift
FROM bought AS a JOIN bought AS b ON a.customer_id = b.customer_id AND a.category < b.category
GROUP BY a.category, b.category, a.buyers, b.buyers
