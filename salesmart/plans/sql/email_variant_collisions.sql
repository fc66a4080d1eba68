WITH raw AS (
  SELECT 'customer' AS role, customer_email AS email FROM pet_sales_flat
  UNION ALL SELECT 'seller', seller_email FROM pet_sales_flat
  UNION ALL SELECT 'store', store_email FROM pet_sales_flat
  UNION ALL SELECT 'supplier', supplier_email FROM pet_sales_flat)
SELECT role, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS normalized_email,
       count(DISTINCT email) AS spellings, count(*) AS rows
FROM raw WHERE email IS NOT NULL GROUP BY ALL HAVING count(DISTINCT email) >= 2
