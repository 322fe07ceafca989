WITH spend AS (
    SELECT source, campaign, date AS day, coalesce(sum(cost_rub) FILTER (cost_rub > 0), 0) AS spent
    FROM ads
    WHERE date IS NOT NULL
    GROUP BY ALL
),
lives AS (
    SELECT source, campaign,
           min(day) + CAST(unnest(range(max(day) - min(day) + 1)) AS INTEGER) AS date
    FROM spend
    GROUP BY source, campaign
)
SELECT * EXCLUDE (stock), if(stock < 0.000001, 0, stock) AS adstock
FROM (SELECT l.source, l.campaign, date,
             CAST(coalesce(sum(spent) FILTER (day = date), 0) AS DECIMAL(28, 6)) AS cost_rub,
             sum(spent * pow(0.5, date - day)) AS stock
      FROM lives AS l
      JOIN spend AS s
          ON s.source = l.source AND s.campaign IS NOT DISTINCT FROM l.campaign AND day <= date
      GROUP BY ALL)
