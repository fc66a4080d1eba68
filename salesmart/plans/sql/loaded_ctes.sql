-- The star after all export batches, as common table expressions.  Load 0 is pet_sales_flat.
-- Each load adds the natural keys that the star lacks, numbered on in key order, NULLs first.
loaded_rows AS (
  SELECT CAST(0 AS BIGINT) AS load, * FROM pet_sales_flat
  UNION ALL SELECT batch_id, * EXCLUDE (batch_id) FROM pet_sales_batches WHERE batch_id IS NOT NULL
),
loaded_customer AS (
  SELECT row_number() OVER (ORDER BY load, email NULLS FIRST) AS customer_id, *
  FROM (SELECT min(load) AS load, customer_email AS email FROM loaded_rows GROUP BY customer_email)
),
loaded_seller AS (
  SELECT row_number() OVER (ORDER BY load, email NULLS FIRST) AS seller_id, *
  FROM (SELECT min(load) AS load, seller_email AS email FROM loaded_rows GROUP BY seller_email)
),
loaded_store AS (
  SELECT row_number() OVER (ORDER BY load, store_name NULLS FIRST, email NULLS FIRST) AS store_id, *
  FROM (SELECT min(load) AS load, store_name, store_email AS email FROM loaded_rows GROUP BY store_name, store_email)
),
loaded_supplier AS (
  SELECT row_number() OVER (ORDER BY load, supplier_email NULLS FIRST) AS supplier_id, *
  FROM (SELECT min(load) AS load, supplier_email FROM loaded_rows GROUP BY supplier_email)
),
loaded_product AS (
  SELECT row_number() OVER (ORDER BY load, product_name NULLS FIRST, supplier_id NULLS FIRST, product_brand NULLS FIRST,
           product_color NULLS FIRST, product_size NULLS FIRST) AS product_id, *
  FROM (SELECT min(r.load) AS load, product_name, supplier_id, product_brand, product_color, product_size
        FROM loaded_rows r LEFT JOIN loaded_supplier s ON r.supplier_email = s.supplier_email
        GROUP BY product_name, supplier_id, product_brand, product_color, product_size)
),
loaded_date AS (
  SELECT row_number() OVER (ORDER BY load, full_date NULLS FIRST) AS date_id, *
  FROM (SELECT min(load) AS load, sale_date AS full_date FROM loaded_rows GROUP BY sale_date)
),
loaded_fact AS (
  SELECT row_number() OVER (ORDER BY m.load, m.id NULLS FIRST, customer_id, seller_id, store_id, product_id, date_id,
           sale_customer_id NULLS FIRST, sale_seller_id NULLS FIRST, sale_product_id NULLS FIRST,
           sale_quantity NULLS FIRST, sale_total_price NULLS FIRST) AS fact_sale_id,
         m.load, customer_id, seller_id, store_id, product_id, su.supplier_id, date_id, full_date, sale_quantity,
         sale_total_price
  FROM loaded_rows m
  JOIN loaded_customer c ON m.customer_email = c.email
  JOIN loaded_seller se ON m.seller_email = se.email
  JOIN loaded_store st ON m.store_name = st.store_name AND m.store_email = st.email
  JOIN loaded_supplier su ON m.supplier_email = su.supplier_email
  JOIN loaded_product p ON m.product_name = p.product_name AND su.supplier_id = p.supplier_id
    AND m.product_brand IS NOT DISTINCT FROM p.product_brand
    AND m.product_color IS NOT DISTINCT FROM p.product_color
    AND m.product_size IS NOT DISTINCT FROM p.product_size
  JOIN loaded_date d ON m.sale_date = d.full_date
)
