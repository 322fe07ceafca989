SELECT month, category, order_rows, customers, sales, refunds,
       CAST(sales - refunds AS DECIMAL(24, 2)) AS revenue,
       sales / nullif(sale_rows, 0) AS average_sale, paid_sales / nullif(sales, 0) AS paid_share,
       sales / nullif(sum(sales) OVER (PARTITION BY month), 0) AS sales_share
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
             nullif(lower(trim(product_category, ' ')), '') AS category,
             count(*) AS order_rows, count(DISTINCT customer_id) AS customers,
             count(*) FILTER (order_amount_rub > 0) AS sale_rows,
             CAST(sum(greatest(order_amount_rub, 0)) AS DECIMAL(24, 2)) AS sales,
             CAST(sum(greatest(-order_amount_rub, 0)) AS DECIMAL(24, 2)) AS refunds,
             sum(if(is_paid, greatest(order_amount_rub, 0), 0)) AS paid_sales
      FROM tagged_orders
      GROUP BY 1, 2)
