SELECT supplier_id, supplier_name, supplier_country,
       CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue, AVG2(product_price) AS avg_product_price,
       CAST(sum(sale_quantity) AS BIGINT) AS total_quantity_sold
FROM sales GROUP BY ALL
