SELECT product_category, CAST(rank AS INTEGER) AS rank, product_id, product_name, total_quantity_sold, total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY total_quantity_sold DESC NULLS LAST,
                               total_revenue DESC NULLS LAST, product_id) AS rank
  FROM (SELECT product_id, product_name, product_category, CAST(sum(sale_quantity) AS BIGINT) AS total_quantity_sold,
               CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue FROM sales GROUP BY ALL))
WHERE rank <= 5
