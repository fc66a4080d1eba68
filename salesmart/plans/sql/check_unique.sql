-- Repeated non-null values of each primary key and unique column.
SELECT 'dim_customer' AS table_name, 'primary_key' AS rule, 'customer_id' AS column_names, count(*) AS violations FROM (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_seller', 'primary_key', 'seller_id', count(*) FROM (SELECT seller_id FROM dim_seller WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_store', 'primary_key', 'store_id', count(*) FROM (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_supplier', 'primary_key', 'supplier_id', count(*) FROM (SELECT supplier_id FROM dim_supplier WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_product', 'primary_key', 'product_id', count(*) FROM (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_date', 'primary_key', 'date_id', count(*) FROM (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL GROUP BY date_id HAVING count(*) > 1)
UNION ALL SELECT 'fact_sales', 'primary_key', 'fact_sale_id', count(*) FROM (SELECT fact_sale_id FROM fact_sales WHERE fact_sale_id IS NOT NULL GROUP BY fact_sale_id HAVING count(*) > 1)
UNION ALL SELECT 'dim_customer', 'unique', 'email', count(*) FROM (SELECT email FROM dim_customer WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL SELECT 'dim_seller', 'unique', 'email', count(*) FROM (SELECT email FROM dim_seller WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL SELECT 'dim_store', 'unique', 'email', count(*) FROM (SELECT email FROM dim_store WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
UNION ALL SELECT 'dim_supplier', 'unique', 'supplier_email', count(*) FROM (SELECT supplier_email FROM dim_supplier WHERE supplier_email IS NOT NULL GROUP BY supplier_email HAVING count(*) > 1)
UNION ALL SELECT 'dim_date', 'unique', 'full_date', count(*) FROM (SELECT full_date FROM dim_date WHERE full_date IS NOT NULL GROUP BY full_date HAVING count(*) > 1)
