WITH reasons(ord, reason) AS (VALUES (0, 'customer_email'), (1, 'seller_email'), (2, 'store_name_or_email'),
                                     (3, 'supplier_email'), (4, 'product_name'), (5, 'sale_date')),
lost AS (
  SELECT CASE WHEN customer_email IS NULL THEN 'customer_email'
              WHEN seller_email IS NULL THEN 'seller_email'
              WHEN store_name IS NULL OR store_email IS NULL THEN 'store_name_or_email'
              WHEN supplier_email IS NULL THEN 'supplier_email'
              WHEN product_name IS NULL THEN 'product_name'
              WHEN sale_date IS NULL THEN 'sale_date' END AS reason, sale_total_price
  FROM pet_sales_flat)
SELECT r.reason, count(l.reason) AS lost_rows, CAST(coalesce(sum(l.sale_total_price), 0) AS DECIMAL(22,2)) AS lost_revenue
FROM reasons r LEFT JOIN lost l ON l.reason = r.reason GROUP BY r.reason
