SELECT table_name, date, nullif(name, '') AS name, nullif(detail, '') AS detail,
       CAST(amount AS DECIMAL(18, 6)) AS amount, nullif(extra, '') AS extra,
       nullif(utm_source, '') AS utm_source, nullif(utm_medium, '') AS utm_medium,
       nullif(utm_campaign, '') AS utm_campaign
FROM (SELECT if(source = 'facebook_ads', 'fb_ads', source) || '_data' AS table_name, date,
             campaign AS name, ad_group AS detail, cost AS amount, slot AS extra,
             utm_source, utm_medium, utm_campaign
      FROM feed_rows
      UNION ALL
      SELECT 'crm_orders_data', order_date, order_id, customer_id, order_amount_rub,
             product_category, utm_source, utm_medium, utm_campaign
      FROM crm_orders_data)
