SELECT customer_id, customer_first_name AS first_name, customer_last_name AS last_name, customer_country AS country,
       count(*) AS total_orders, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_spent,
       AVG2(sale_total_price) AS avg_check
FROM sales GROUP BY ALL
