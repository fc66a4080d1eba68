SELECT customer_country AS country, product_category,
       grouping(customer_country) = 1 AS is_country_total, grouping(product_category) = 1 AS is_category_total,
       count(*) AS orders, CAST(sum(sale_quantity) AS BIGINT) AS units,
       CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS revenue
FROM sales GROUP BY CUBE (customer_country, product_category)
