WITH accounts AS (
  SELECT customer_id, email, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS person,
         (SELECT count(*) FROM fact_sales f WHERE f.customer_id = c.customer_id) AS sales,
         (SELECT CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(22,2)) FROM fact_sales f WHERE f.customer_id = c.customer_id) AS revenue
  FROM dim_customer c WHERE email IS NOT NULL)
SELECT customer_id, email, first_value(customer_id) OVER (PARTITION BY person ORDER BY sales DESC, customer_id) AS merged_id, sales, revenue
FROM accounts QUALIFY count(*) OVER (PARTITION BY person) > 1
