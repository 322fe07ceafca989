WITH days AS (
    SELECT date, source, campaign, CAST(sum(cost_rub) AS DECIMAL(28, 6)) AS cost_rub
    FROM ads
    WHERE date IS NOT NULL AND cost_rub IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT d.date, d.source, d.campaign, d.cost_rub, count(*) AS n,
           list(h.cost_rub ORDER BY h.cost_rub) AS history
    FROM days AS d
    JOIN days AS h
        ON h.source = d.source AND h.campaign IS NOT DISTINCT FROM d.campaign
           AND h.date BETWEEN d.date - 28 AND d.date - 1
    GROUP BY ALL
)
SELECT date, source, campaign, cost_rub, CAST(n AS INTEGER) AS history_days,
       CAST(twice_usual AS DOUBLE) / 2 AS usual_cost,
       if(2 * cost_rub > 3 * twice_usual, 'high', 'low') AS direction
FROM (SELECT *, history[(n + 1) // 2] + history[n // 2 + 1] AS twice_usual FROM compared)
WHERE n >= 7 AND twice_usual > 0 AND (2 * cost_rub > 3 * twice_usual OR 6 * cost_rub < twice_usual)
