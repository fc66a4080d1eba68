-- Products matched on name and supplier only: one fact row per matching variant.
SELECT row_number() OVER (ORDER BY source_row_id NULLS FIRST, customer_id, seller_id, store_id, product_id,
         date_id, sale_customer_source_id NULLS FIRST, sale_seller_source_id NULLS FIRST,
         sale_product_source_id NULLS FIRST, sale_quantity NULLS FIRST, sale_total_price NULLS FIRST)
         AS fact_sale_id, *
FROM (
  SELECT m.id AS source_row_id, c.customer_id, se.seller_id, st.store_id, p.product_id, d.date_id,
         m.sale_customer_id AS sale_customer_source_id, m.sale_seller_id AS sale_seller_source_id,
         m.sale_product_id AS sale_product_source_id, m.sale_quantity, m.sale_total_price
  FROM pet_sales_flat m
  JOIN dim_customer c ON m.customer_email = c.email
  JOIN dim_seller se ON m.seller_email = se.email
  JOIN dim_store st ON m.store_name = st.store_name AND m.store_email = st.email
  JOIN dim_supplier su ON m.supplier_email = su.supplier_email
  JOIN dim_product p ON m.product_name = p.product_name AND su.supplier_id = p.supplier_id
  JOIN dim_date d ON m.sale_date = d.full_date
)
