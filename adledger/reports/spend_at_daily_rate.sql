SELECT date, source, campaign, cost_usd, rate_date,
       CAST(coalesce(rub_per_usd, 90) AS DECIMAL(9, 4)) AS rate,
       CAST(round(cost_usd * rate, 2) AS DECIMAL(24, 2)) AS cost_rub,
       CAST(round(cost_usd * 90, 2) AS DECIMAL(24, 2)) AS cost_rub_fixed
FROM (SELECT date, source, campaign, CAST(sum(cost) AS DECIMAL(28, 6)) AS cost_usd
      FROM ads
      WHERE source <> 'yandex_direct'
      GROUP BY ALL)
ASOF LEFT JOIN (SELECT * FROM usd_rates WHERE rub_per_usd IS NOT NULL) ON date >= rate_date
