SELECT table_name, row_id, nullif(load, 0) AS batch_id, key_1, key_2, key_3, key_4, key_5,
       CAST(sale_quantity AS INTEGER) AS sale_quantity, CAST(sale_total_price AS DECIMAL(12,2)) AS sale_total_price
FROM (
  SELECT 'dim_customer' AS table_name, customer_id AS row_id, load, email AS key_1, NULL AS key_2, NULL AS key_3,
         NULL AS key_4, NULL AS key_5, NULL AS sale_quantity, NULL AS sale_total_price FROM loaded_customer
  UNION ALL SELECT 'dim_seller', seller_id, load, email, NULL, NULL, NULL, NULL, NULL, NULL FROM loaded_seller
  UNION ALL SELECT 'dim_store', store_id, load, store_name, email, NULL, NULL, NULL, NULL, NULL FROM loaded_store
  UNION ALL SELECT 'dim_supplier', supplier_id, load, supplier_email, NULL, NULL, NULL, NULL, NULL, NULL FROM loaded_supplier
  UNION ALL SELECT 'dim_product', product_id, load, product_name, CAST(supplier_id AS VARCHAR), product_brand,
         product_color, product_size, NULL, NULL FROM loaded_product
  UNION ALL SELECT 'dim_date', date_id, load, strftime(full_date, '%Y-%m-%d'), NULL, NULL, NULL, NULL, NULL, NULL FROM loaded_date
  UNION ALL SELECT 'fact_sales', fact_sale_id, load, CAST(customer_id AS VARCHAR), CAST(seller_id AS VARCHAR),
         CAST(store_id AS VARCHAR), CAST(product_id AS VARCHAR), CAST(date_id AS VARCHAR), sale_quantity, sale_total_price
  FROM loaded_fact)
