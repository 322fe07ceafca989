SELECT source, campaign, count(*) AS days, regr_intercept(ln(clicks), ln(cost)) AS intercept,
       regr_slope(ln(clicks), ln(cost)) AS elasticity,
       if(count(DISTINCT clicks) > 1, regr_r2(ln(clicks), ln(cost)), NULL) AS r_squared
FROM (SELECT source, campaign, sum(cost_rub) AS cost, sum(clicks) AS clicks
      FROM ads
      WHERE date IS NOT NULL
      GROUP BY date, source, campaign)
WHERE cost > 0 AND clicks > 0
GROUP BY source, campaign
HAVING count(*) >= 20 AND count(DISTINCT cost) > 1
