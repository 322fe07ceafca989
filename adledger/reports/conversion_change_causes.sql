WITH sides AS (
    SELECT CAST(date_trunc('month', date + to_months(lag)) AS DATE) AS month, source, campaign, lag,
           sum(conversions) AS conversions, CAST(sum(cost_rub) AS DOUBLE) AS spend,
           sum(impressions) / spend AS reach, sum(clicks) / sum(impressions) AS click_rate,
           CAST(sum(conversions) AS DOUBLE) / sum(clicks) AS conversion_rate,
           spend > 0 AND sum(impressions) > 0 AND sum(clicks) > 0 AND sum(conversions) > 0
               AS positive
    FROM (SELECT *, unnest([0, 1]) AS lag FROM ads)
    JOIN cursors USING (source)
    WHERE date + to_months(lag) <= last_date
    GROUP BY 1, 2, 3, 4
),

months AS (SELECT * FROM sides WHERE lag = 0),

earlier AS (SELECT * FROM sides WHERE lag = 1),

pairs AS (
    SELECT n.month, n.source, n, b, n.conversions - b.conversions AS change,
           if(change = 0, CAST(n.conversions AS DOUBLE),
              change / ln(CAST(n.conversions AS DOUBLE) / b.conversions)) AS weight
    FROM months n
    JOIN earlier b
      ON n.month = b.month AND n.source = b.source AND n.campaign IS NOT DISTINCT FROM b.campaign
    WHERE n.positive AND b.positive
)

SELECT month, source, CAST(old AS DECIMAL(28, 6)) AS prev_conversions,
       CAST(new AS DECIMAL(28, 6)) AS conversions,
       coalesce(sum(weight * ln(n.spend / b.spend)), 0) AS from_spend,
       coalesce(sum(weight * ln(n.reach / b.reach)), 0) AS from_price,
       coalesce(sum(weight * ln(n.click_rate / b.click_rate)), 0) AS from_click_rate,
       coalesce(sum(weight * ln(n.conversion_rate / b.conversion_rate)), 0)
           AS from_conversion_rate,
       CAST(new - old - coalesce(sum(change), 0) AS DOUBLE) AS from_turnover
FROM (SELECT month, source, coalesce(sum(conversions), 0) AS new FROM months GROUP BY ALL)
JOIN (SELECT month, source, coalesce(sum(conversions), 0) AS old FROM earlier GROUP BY ALL)
     USING (month, source)
LEFT JOIN pairs USING (month, source)
GROUP BY month, source, old, new
