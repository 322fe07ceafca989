SELECT month, utm_source, outcome, count(*) AS order_rows,
       CAST(coalesce(sum(order_amount_rub), 0) AS DECIMAL(24, 2)) AS revenue
FROM (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month,
             CASE WHEN order_date IS NULL THEN 'no_date'
                  WHEN NOT is_paid THEN 'unpaid'
                  WHEN tag IS NULL THEN 'no_rule'
                  WHEN EXISTS (SELECT 1 FROM ads AS a
                               WHERE a.date = o.order_date AND a.utm_source = o.utm_source
                                 AND a.utm_campaign = o.tag) THEN 'in_mart'
                  ELSE 'no_ad'
             END AS outcome
      FROM tagged_orders AS o)
GROUP BY ALL
