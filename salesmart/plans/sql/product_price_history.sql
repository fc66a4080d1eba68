SELECT product_name, supplier_email, product_brand, product_color, product_size, product_price,
       min(sale_date) AS first_seen, max(sale_date) AS last_seen, count(*) AS sales
FROM pet_sales_flat WHERE product_price IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
