WITH given AS (SELECT * FROM fact_sales ORDER BY fact_sale_id DESC LIMIT 1)
SELECT lookup, f.*
FROM fact_sales f, given g, (VALUES ('customer_id'), ('seller_id'), ('store_id'), ('product_id'), ('date_id'),
  ('sale_total_price+date_id'), ('product_id+date_id')) AS l(lookup)
WHERE CASE lookup
  WHEN 'customer_id' THEN f.customer_id = g.customer_id
  WHEN 'seller_id' THEN f.seller_id = g.seller_id
  WHEN 'store_id' THEN f.store_id = g.store_id
  WHEN 'product_id' THEN f.product_id = g.product_id
  WHEN 'date_id' THEN f.date_id = g.date_id
  WHEN 'sale_total_price+date_id' THEN f.sale_total_price = g.sale_total_price AND f.date_id = g.date_id
  ELSE f.product_id = g.product_id AND f.date_id = g.date_id END
