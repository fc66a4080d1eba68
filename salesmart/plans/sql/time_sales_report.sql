SELECT year_num, month_num, month_name, count(*) AS total_orders,
       CAST(sum(sale_quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue,
       AVG2(sale_total_price) AS avg_order_value
FROM sales GROUP BY ALL
