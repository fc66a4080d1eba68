SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, count(*) AS rows,
       CAST(sum(sale_quantity) AS BIGINT) AS units, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS revenue
FROM pet_sales_flat GROUP BY ALL
