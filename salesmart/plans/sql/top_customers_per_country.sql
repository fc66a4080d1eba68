SELECT country, CAST(rank AS INTEGER) AS rank, customer_id, total_spent, total_orders FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_spent DESC NULLS LAST, customer_id) AS rank
  FROM (SELECT customer_id, customer_country AS country, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_spent,
               count(*) AS total_orders FROM sales GROUP BY ALL))
WHERE rank <= 10
