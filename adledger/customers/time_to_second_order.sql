WITH customers AS (
    SELECT first_source, DATE '2025-06-30' - first_date AS watched_days,
           min(nullif(order_date, first_date)) - first_date AS waited_days
    FROM known_orders
    WHERE order_date <= DATE '2025-06-30'
    GROUP BY customer_id, first_source, first_date
),

weeks AS (
    SELECT first_source, CAST(week AS INTEGER) AS week, count(*) AS waiting,
           count(*) FILTER (waited_days <= 7 * week) AS reordered
    FROM (SELECT *, unnest(generate_series(1, watched_days // 7)) AS week FROM customers)
    WHERE waited_days IS NULL OR waited_days > 7 * (week - 1)
    GROUP BY ALL
)

SELECT first_source, week, waiting, reordered,
       1 - product(1 - reordered / waiting) OVER (PARTITION BY first_source ORDER BY week)
           AS reordered_share
FROM weeks
