SELECT n.date, n.source, n.campaign, if(o.stage IS NULL, 'inserted', 'updated') AS change,
       o.cost_rub AS old_cost_rub, n.cost_rub, o.orders AS old_orders, n.orders,
       o.revenue AS old_revenue, n.revenue
FROM (SELECT * EXCLUDE (stage) FROM staged_marts WHERE stage = 'stored'
      EXCEPT
      SELECT * EXCLUDE (stage) FROM staged_marts WHERE stage = 'early') AS n
LEFT JOIN (SELECT * FROM staged_marts WHERE stage = 'early') AS o
    ON o.source = n.source AND o.date IS NOT DISTINCT FROM n.date
       AND o.campaign IS NOT DISTINCT FROM n.campaign
