SELECT order_id, order_date, utm_source,
       coalesce(own_medium, usual_medium) AS utm_medium,
       coalesce(own_campaign, usual_campaign) AS utm_campaign,
       own_medium IS NULL AND usual_medium IS NOT NULL
           OR own_campaign IS NULL AND usual_campaign IS NOT NULL AS filled
FROM (SELECT *, nullif(utm_medium, '') AS own_medium, nullif(utm_campaign, '') AS own_campaign,
             CASE WHEN utm_source IN ('google', 'yandex') THEN 'cpc'
                  WHEN utm_source = 'facebook' THEN 'paid_social'
             END AS usual_medium,
             CASE WHEN utm_source NOT IN ('direct', 'organic', '') THEN utm_source || '_campaign'
             END AS usual_campaign
      FROM crm_orders_data)
