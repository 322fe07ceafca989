WITH weeks AS (
    SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, source, campaign,
           CAST(sum(cost_rub) AS DECIMAL(28, 6)) AS cost_rub,
           CAST(sum(conversions) AS DECIMAL(28, 6)) AS conversions
    FROM ads
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT w.*, p.cost_rub AS prev_cost_rub, p.conversions AS prev_conversions,
       CAST(w.cost_rub - p.cost_rub AS DOUBLE) / nullif(p.cost_rub, 0) AS cost_change
FROM weeks AS w
LEFT JOIN weeks AS p
    ON p.week_start = w.week_start - 7 AND p.source = w.source
       AND p.campaign IS NOT DISTINCT FROM w.campaign
