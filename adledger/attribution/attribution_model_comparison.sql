WITH days AS (
    SELECT customer_id, order_date, CAST(coalesce(sum(order_amount_rub), 0) AS DOUBLE) AS revenue
    FROM known_orders
    GROUP BY ALL
),

paid AS (
    SELECT customer_id, order_date AS touched, utm_source, count(*) AS orders
    FROM tagged_orders
    WHERE is_paid
    GROUP BY ALL
),

touches AS (
    SELECT days.*, coalesce(utm_source, 'unpaid') AS credited, coalesce(orders, 1) AS weight,
           if(touched > min(touched) OVER journey, 0, coalesce(orders, 1)) AS first_weight,
           if(touched < max(touched) OVER journey, 0, coalesce(orders, 1)) AS last_weight
    FROM days
    LEFT JOIN paid
      ON days.customer_id = paid.customer_id AND touched BETWEEN order_date - 90 AND order_date
    WINDOW journey AS (PARTITION BY days.customer_id, order_date)
),

credits AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, credited,
           revenue * first_weight / sum(first_weight) OVER journey AS by_first,
           revenue * last_weight / sum(last_weight) OVER journey AS by_last,
           revenue * weight / sum(weight) OVER journey AS evenly
    FROM touches
    WINDOW journey AS (PARTITION BY customer_id, order_date)
)

SELECT month, channel, sum(if(credited = channel, by_first, 0)) AS first_touch,
       sum(if(credited = channel, by_last, 0)) AS last_touch,
       sum(if(credited = channel, evenly, 0)) AS linear
FROM (SELECT *, unnest(['google', 'yandex', 'facebook', 'unpaid']) AS channel FROM credits)
GROUP BY month, channel
