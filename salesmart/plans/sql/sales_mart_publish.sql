WITH marked AS (
  SELECT *, customer_first_name IS NULL OR customer_last_name IS NULL OR customer_email IS NULL
         OR seller_first_name IS NULL OR seller_last_name IS NULL OR seller_email IS NULL OR store_name IS NULL
         OR store_email IS NULL OR supplier_name IS NULL OR supplier_email IS NULL OR product_name IS NULL
         OR sale_date IS NULL OR sale_quantity IS NULL OR sale_total_price IS NULL
         OR store_name > min(store_name) OVER (PARTITION BY store_email) AS quarantined
  FROM pet_sales_flat),
good AS (SELECT * FROM marked WHERE NOT quarantined),
money AS (SELECT CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(22,2)) AS revenue FROM good),
products AS (SELECT DISTINCT product_name, supplier_email, product_brand, product_color, product_size FROM good)
SELECT 'dim_customer' AS table_name, count(DISTINCT customer_email) AS rows, CAST(NULL AS DECIMAL(22,2)) AS revenue FROM good
UNION ALL SELECT 'dim_seller', count(DISTINCT seller_email), NULL FROM good
UNION ALL SELECT 'dim_store', count(DISTINCT store_email), NULL FROM good
UNION ALL SELECT 'dim_supplier', count(DISTINCT supplier_email), NULL FROM good
UNION ALL SELECT 'dim_product', count(*), NULL FROM products
UNION ALL SELECT 'dim_date', count(DISTINCT sale_date), NULL FROM good
UNION ALL SELECT 'fact_sales', count(*), (SELECT revenue FROM money) FROM good
UNION ALL SELECT 'product_sales_report', count(*), (SELECT revenue FROM money) FROM products
UNION ALL SELECT 'customer_sales_report', count(DISTINCT customer_email), (SELECT revenue FROM money) FROM good
UNION ALL SELECT 'time_sales_report', count(DISTINCT date_trunc('month', sale_date)), (SELECT revenue FROM money) FROM good
UNION ALL SELECT 'store_sales_report', count(DISTINCT store_email), (SELECT revenue FROM money) FROM good
UNION ALL SELECT 'supplier_sales_report', count(DISTINCT supplier_email), (SELECT revenue FROM money) FROM good
UNION ALL SELECT 'product_quality_report', count(*), (SELECT revenue FROM money) FROM products
UNION ALL SELECT 'quarantined_sales', count(*), CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(22,2))
FROM marked WHERE quarantined
