WITH matches AS (
    SELECT priority, order_amount_rub, priority = min(priority) OVER (PARTITION BY line) AS wins
    FROM (SELECT row_number() OVER () AS line, * FROM tagged_orders WHERE is_paid)
    JOIN campaign_rules ON contains(lower(product_category), lower(keyword))
)
SELECT priority, keyword, utm_campaign, count(wins) AS rows_matched,
       count(*) FILTER (wins) AS rows_won,
       CAST(coalesce(sum(order_amount_rub) FILTER (wins), 0) AS DECIMAL(24, 2)) AS revenue_won
FROM campaign_rules
LEFT JOIN matches USING (priority)
GROUP BY ALL
