SELECT product_id, product_name, product_rating, product_reviews,
       CAST(sum(sale_quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue, count(*) AS times_purchased
FROM sales GROUP BY ALL
