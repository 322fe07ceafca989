WITH spend AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, channel,
           CAST(coalesce(sum(cost_rub), 0) AS DECIMAL(28, 6)) AS cost_rub
    FROM ads
    WHERE date IS NOT NULL
    GROUP BY ALL
),
won AS (
    SELECT *, coalesce(sum(order_amount_rub) OVER (PARTITION BY month, channel ORDER BY age), 0)
                  AS earned
    FROM (SELECT *, CAST(date_trunc('month', first_date) AS DATE) AS month, first_source AS channel,
                 CAST(date_diff('month', first_date, order_date) AS INTEGER) AS age
          FROM known_orders)
)
SELECT month, channel, cost_rub, count(DISTINCT customer_id) AS new_customers,
       CAST(coalesce(sum(order_amount_rub), 0) AS DECIMAL(24, 2)) AS revenue_to_date,
       min(age) FILTER (earned * 0.3 >= cost_rub) AS payback_months
FROM spend LEFT JOIN won USING (month, channel)
GROUP BY ALL
