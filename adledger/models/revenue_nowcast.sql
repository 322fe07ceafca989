WITH received AS (
    SELECT *, CAST(DATE '2025-06-30' - order_date AS INTEGER) AS age_days,
           greatest(CAST(received_at AS DATE) - order_date, 0) AS delay
    FROM crm_orders_data
    WHERE order_date <= DATE '2025-06-30' AND received_at < TIMESTAMP '2025-07-01'
),

steps AS (
    SELECT step, count(*) FILTER (delay < step) / count(*) AS in_earlier
    FROM (SELECT DISTINCT delay AS step FROM received)
    JOIN received ON step BETWEEN delay AND age_days
    GROUP BY step
),

days AS (
    SELECT *, (SELECT coalesce(product(in_earlier), 1) FROM steps WHERE step > age_days)
                  AS arrived_share
    FROM (SELECT DATE '2025-06-30' - age AS date, utm_source, age AS age_days,
                 CAST(coalesce(sum(order_amount_rub) FILTER (r.age_days = age), 0)
                      AS DECIMAL(24, 2)) AS revenue_so_far
          FROM (SELECT *, CAST(unnest(range(28)) AS INTEGER) AS age FROM received) AS r
          GROUP BY age, utm_source)
)

SELECT *, revenue_so_far + (1 - arrived_share) * coalesce(
              sum(revenue_so_far) OVER channel / nullif(sum(arrived_share) OVER channel, 0), 0)
          AS expected_revenue
FROM days
WINDOW channel AS (PARTITION BY utm_source)
