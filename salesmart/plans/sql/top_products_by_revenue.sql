SELECT product_name, total_revenue, total_quantity_sold FROM (
  SELECT product_id, product_name, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue,
         CAST(sum(sale_quantity) AS BIGINT) AS total_quantity_sold
  FROM sales GROUP BY product_id, product_name)
ORDER BY total_revenue DESC NULLS LAST, product_id LIMIT 10
