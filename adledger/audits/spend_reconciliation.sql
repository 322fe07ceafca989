SELECT month, source, outcome, count(*) AS ad_days,
       CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
       CAST(coalesce(sum(cost_rub), 0) AS DECIMAL(28, 6)) AS cost_rub
FROM (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month,
             CASE WHEN date IS NULL THEN 'no_date'
                  WHEN coalesce(utm_source, '') NOT IN ('google', 'yandex', 'facebook')
                      THEN 'wrong_channel'
                  WHEN coalesce(utm_campaign, '') = '' THEN 'untagged'
                  WHEN utm_campaign NOT IN ('brand_solar', 'brand_smarthome', 'brand_heating')
                      THEN 'no_rule'
                  WHEN EXISTS (SELECT 1 FROM sales AS s
                               WHERE s.date = a.date AND s.utm_source = a.utm_source
                                 AND s.utm_campaign = a.utm_campaign) THEN 'matched'
                  ELSE 'no_sale'
             END AS outcome
      FROM ads AS a)
GROUP BY ALL
