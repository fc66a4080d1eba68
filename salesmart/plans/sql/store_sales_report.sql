SELECT store_id, store_name, store_city AS city, store_country AS country, count(*) AS total_orders,
       CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue, AVG2(sale_total_price) AS avg_check
FROM sales GROUP BY ALL
