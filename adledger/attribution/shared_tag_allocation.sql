SELECT date, source, campaign, CAST(sum(spent) AS DECIMAL(28, 6)) AS cost_rub,
       coalesce(sum(share * amount), 0) AS allocated_revenue,
       allocated_revenue / sum(spent) AS roas
FROM (SELECT date, source, campaign, utm_source, utm_campaign, cost_rub AS spent,
             CAST(cost_rub AS DOUBLE)
                 / sum(cost_rub) OVER (PARTITION BY date, utm_source, utm_campaign) AS share
      FROM ads
      WHERE cost_rub > 0)
LEFT JOIN (SELECT date, utm_source, utm_campaign, sum(revenue) AS amount FROM sales GROUP BY ALL)
    USING (date, utm_source, utm_campaign)
GROUP BY date, source, campaign
