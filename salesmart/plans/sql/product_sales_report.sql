SELECT product_id, product_name, product_category, product_rating, product_reviews,
       CAST(sum(sale_quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue,
       CAST(AVG2(product_rating) AS DECIMAL(4,2)) AS avg_rating,
       CAST(sum(product_reviews) AS BIGINT) AS total_reviews
FROM sales GROUP BY ALL
