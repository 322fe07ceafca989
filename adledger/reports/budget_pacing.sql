WITH days AS (
    SELECT source, campaign, date, coalesce(cost_rub, 0) AS cost
    FROM ads
    WHERE date BETWEEN DATE '2025-05-01' AND DATE '2025-06-24'
    UNION ALL
    SELECT source, campaign, date + 7, coalesce(cost_rub, 0)
    FROM ads
    WHERE date + 7 BETWEEN DATE '2025-06-25' AND DATE '2025-06-30'
)
SELECT source, campaign,
       CAST(sum(if(month(date) = 5, cost, 0)) AS DECIMAL(28, 6)) AS last_month_cost,
       CAST(sum(if(month(date) = 6 AND day(date) <= 24, cost, 0)) AS DECIMAL(28, 6))
           AS cost_to_date,
       CAST(sum(if(month(date) = 6, cost, 0)) AS DECIMAL(28, 6)) AS projected_cost,
       CAST(projected_cost AS DOUBLE) / nullif(last_month_cost, 0) AS pace
FROM days
GROUP BY source, campaign
