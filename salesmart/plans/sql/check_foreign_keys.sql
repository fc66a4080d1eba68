SELECT 'dim_product' AS table_name, 'foreign_key' AS rule, 'supplier_id' AS column_names, count(*) AS violations
FROM dim_product WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM dim_supplier WHERE supplier_id IS NOT NULL)
UNION ALL SELECT 'fact_sales', 'foreign_key', 'customer_id', count(*) FROM fact_sales
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'fact_sales', 'foreign_key', 'seller_id', count(*) FROM fact_sales
WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM dim_seller WHERE seller_id IS NOT NULL)
UNION ALL SELECT 'fact_sales', 'foreign_key', 'store_id', count(*) FROM fact_sales
WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)
UNION ALL SELECT 'fact_sales', 'foreign_key', 'product_id', count(*) FROM fact_sales
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
UNION ALL SELECT 'fact_sales', 'foreign_key', 'date_id', count(*) FROM fact_sales
WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL)
