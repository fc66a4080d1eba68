-- The star built from pet_sales_flat, as common table expressions.
-- Survivor rows: lowest id, then the dimension columns in order, NULLs first.
-- Ids: natural-key order, NULLs first.
dim_customer AS (
  SELECT row_number() OVER (ORDER BY email NULLS FIRST) AS customer_id, * EXCLUDE (rn)
  FROM (
    SELECT customer_first_name AS first_name, customer_last_name AS last_name, customer_age AS age,
           customer_email AS email, customer_country AS country, customer_postal_code AS postal_code,
           customer_pet_type AS pet_type, customer_pet_name AS pet_name, customer_pet_breed AS pet_breed,
           pet_category,
           row_number() OVER (PARTITION BY customer_email ORDER BY id NULLS FIRST,
             customer_first_name NULLS FIRST, customer_last_name NULLS FIRST, customer_age NULLS FIRST,
             customer_country NULLS FIRST, customer_postal_code NULLS FIRST, customer_pet_type NULLS FIRST,
             customer_pet_name NULLS FIRST, customer_pet_breed NULLS FIRST, pet_category NULLS FIRST) AS rn
    FROM pet_sales_flat) WHERE rn = 1
),
dim_seller AS (
  SELECT row_number() OVER (ORDER BY email NULLS FIRST) AS seller_id, * EXCLUDE (rn)
  FROM (
    SELECT seller_first_name AS first_name, seller_last_name AS last_name, seller_email AS email,
           seller_country AS country, seller_postal_code AS postal_code,
           row_number() OVER (PARTITION BY seller_email ORDER BY id NULLS FIRST, seller_first_name NULLS FIRST,
             seller_last_name NULLS FIRST, seller_country NULLS FIRST, seller_postal_code NULLS FIRST) AS rn
    FROM pet_sales_flat) WHERE rn = 1
),
dim_store AS (
  SELECT row_number() OVER (ORDER BY store_name NULLS FIRST, email NULLS FIRST) AS store_id, * EXCLUDE (rn)
  FROM (
    SELECT store_name, store_location, store_city AS city, store_state AS state, store_country AS country,
           store_phone AS phone, store_email AS email,
           row_number() OVER (PARTITION BY store_name, store_email ORDER BY id NULLS FIRST,
             store_location NULLS FIRST, store_city NULLS FIRST, store_state NULLS FIRST,
             store_country NULLS FIRST, store_phone NULLS FIRST) AS rn
    FROM pet_sales_flat) WHERE rn = 1
),
dim_supplier AS (
  SELECT row_number() OVER (ORDER BY supplier_email NULLS FIRST) AS supplier_id, * EXCLUDE (rn)
  FROM (
    SELECT supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city,
           supplier_country,
           row_number() OVER (PARTITION BY supplier_email ORDER BY id NULLS FIRST, supplier_name NULLS FIRST,
             supplier_contact NULLS FIRST, supplier_phone NULLS FIRST, supplier_address NULLS FIRST,
             supplier_city NULLS FIRST, supplier_country NULLS FIRST) AS rn
    FROM pet_sales_flat) WHERE rn = 1
),
product_rows AS (
  SELECT s.supplier_id, m.*
  FROM pet_sales_flat m LEFT JOIN dim_supplier s ON m.supplier_email = s.supplier_email
),
dim_product AS (
  SELECT row_number() OVER (ORDER BY product_name NULLS FIRST, supplier_id NULLS FIRST, product_brand NULLS FIRST,
           product_color NULLS FIRST, product_size NULLS FIRST) AS product_id, * EXCLUDE (rn)
  FROM (
    SELECT supplier_id, product_name, product_category, product_price, product_quantity AS available_quantity,
           product_weight, product_color, product_size, product_brand, product_material, product_description,
           product_rating, product_reviews, product_release_date, product_expiry_date,
           row_number() OVER (PARTITION BY product_name, supplier_id, product_brand, product_color, product_size
             ORDER BY id NULLS FIRST, product_category NULLS FIRST, product_price NULLS FIRST,
             product_quantity NULLS FIRST, product_weight NULLS FIRST, product_material NULLS FIRST,
             product_description NULLS FIRST, product_rating NULLS FIRST, product_reviews NULLS FIRST,
             product_release_date NULLS FIRST, product_expiry_date NULLS FIRST) AS rn
    FROM product_rows) WHERE rn = 1
),
dim_date AS (
  SELECT row_number() OVER (ORDER BY full_date NULLS FIRST) AS date_id, full_date,
         CAST(year(full_date) AS INTEGER) AS year_num, CAST(month(full_date) AS INTEGER) AS month_num,
         monthname(full_date) AS month_name, CAST(quarter(full_date) AS INTEGER) AS quarter_num,
         CAST(day(full_date) AS INTEGER) AS day_num, dayname(full_date) AS day_name,
         CAST(NULL AS INTEGER) AS week_num, CAST(NULL AS BOOLEAN) AS is_weekend
  FROM (SELECT DISTINCT sale_date AS full_date FROM pet_sales_flat)
),
fact_rows AS (
  SELECT m.id AS source_row_id, c.customer_id, se.seller_id, st.store_id, p.product_id, d.date_id,
         m.sale_customer_id AS sale_customer_source_id, m.sale_seller_id AS sale_seller_source_id,
         m.sale_product_id AS sale_product_source_id, m.sale_quantity, m.sale_total_price
  FROM pet_sales_flat m
  JOIN dim_customer c ON m.customer_email = c.email
  JOIN dim_seller se ON m.seller_email = se.email
  JOIN dim_store st ON m.store_name = st.store_name AND m.store_email = st.email
  JOIN dim_supplier su ON m.supplier_email = su.supplier_email
  JOIN dim_product p ON m.product_name = p.product_name AND su.supplier_id = p.supplier_id
    AND m.product_brand IS NOT DISTINCT FROM p.product_brand
    AND m.product_color IS NOT DISTINCT FROM p.product_color
    AND m.product_size IS NOT DISTINCT FROM p.product_size
  JOIN dim_date d ON m.sale_date = d.full_date
),
fact_sales AS (
  SELECT row_number() OVER (ORDER BY source_row_id NULLS FIRST, customer_id, seller_id, store_id, product_id,
           date_id, sale_customer_source_id NULLS FIRST, sale_seller_source_id NULLS FIRST,
           sale_product_source_id NULLS FIRST, sale_quantity NULLS FIRST, sale_total_price NULLS FIRST)
           AS fact_sale_id, *
  FROM fact_rows
),
sales AS (
  SELECT f.*, c.first_name AS customer_first_name, c.last_name AS customer_last_name,
         c.country AS customer_country, se.first_name AS seller_first_name, se.last_name AS seller_last_name,
         se.country AS seller_country, st.store_name, st.city AS store_city, st.country AS store_country,
         p.product_name, p.product_category, p.product_rating, p.product_reviews, p.product_price, p.supplier_id,
         su.supplier_name, su.supplier_country, d.full_date, d.year_num, d.quarter_num, d.month_num,
         d.month_name, d.day_name
  FROM fact_sales f
  JOIN dim_customer c ON f.customer_id = c.customer_id
  JOIN dim_seller se ON f.seller_id = se.seller_id
  JOIN dim_store st ON f.store_id = st.store_id
  JOIN dim_product p ON f.product_id = p.product_id
  LEFT JOIN dim_supplier su ON p.supplier_id = su.supplier_id
  JOIN dim_date d ON f.date_id = d.date_id
)
