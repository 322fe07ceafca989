SELECT date, source, campaign, ad_group, utm_source, utm_campaign, clicks, cost_rub,
       sales.utm_medium AS sales_medium, orders, revenue, customers
FROM ads LEFT JOIN sales USING (date, utm_source, utm_campaign)
