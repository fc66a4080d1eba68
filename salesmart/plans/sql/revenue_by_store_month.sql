SELECT store_id, store_name, year_num, month_num, count(*) AS orders, CAST(sum(sale_quantity) AS BIGINT) AS units,
       CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS revenue
FROM sales GROUP BY ALL
