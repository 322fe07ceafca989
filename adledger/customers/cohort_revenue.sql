WITH aged AS (
    SELECT *, CAST(date_trunc('month', first_date) AS DATE) AS cohort_month,
           CAST(date_diff('month', first_date, order_date) AS INTEGER) AS age_months,
           count(DISTINCT customer_id) OVER (
               PARTITION BY date_trunc('month', first_date), first_source) AS cohort_size
    FROM known_orders
)
SELECT *,
       CAST(sum(revenue) OVER (PARTITION BY cohort_month, first_source ORDER BY age_months)
            AS DOUBLE) / cohort_size AS value_per_customer
FROM (SELECT cohort_month, first_source, age_months, cohort_size,
             count(DISTINCT customer_id) AS active_customers,
             active_customers / cohort_size AS retention,
             CAST(coalesce(sum(order_amount_rub), 0) AS DECIMAL(24, 2)) AS revenue
      FROM aged
      GROUP BY cohort_month, first_source, age_months, cohort_size)
