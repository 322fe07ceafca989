WITH shares AS (
    SELECT a.date, source, campaign, order_rows, amount,
           clicks / sum(clicks) OVER (PARTITION BY order_date, o.utm_source, tag) AS share
    FROM (SELECT order_date, utm_source, tag, count(*) AS order_rows,
                 coalesce(sum(order_amount_rub), 0) AS amount
          FROM tagged_orders
          GROUP BY ALL) AS o
    JOIN ads AS a
        ON a.utm_source = o.utm_source AND a.utm_campaign = tag
           AND a.date BETWEEN order_date - 7 AND order_date
    WHERE clicks > 0
)
SELECT date, source, campaign, sum(share * order_rows) AS credited_orders,
       sum(share * amount) AS credited_revenue
FROM shares
GROUP BY ALL
