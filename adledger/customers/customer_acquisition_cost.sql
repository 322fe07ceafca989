SELECT CAST(date_trunc('month', date) AS DATE) AS month, channel,
       count(DISTINCT customer_id) AS new_customers,
       CAST(coalesce(sum(spent), 0) AS DECIMAL(28, 6)) AS cost_rub,
       CAST(cost_rub AS DOUBLE) / nullif(new_customers, 0) AS cac,
       CAST(coalesce(sum(order_amount_rub), 0) AS DECIMAL(24, 2)) AS revenue_90d
FROM (SELECT date, channel, cost_rub AS spent FROM ads WHERE date IS NOT NULL
      UNION ALL BY NAME
      SELECT first_date AS date, first_source AS channel, customer_id, order_amount_rub
      FROM known_orders
      WHERE first_source IN ('google', 'yandex', 'facebook') AND order_date <= first_date + 89)
GROUP BY month, channel
