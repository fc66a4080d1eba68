SELECT day_name, count(*) AS orders, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS revenue,
       AVG2(sale_total_price) AS avg_check
FROM sales GROUP BY day_name
