WITH base AS (
  SELECT customer_id, max(full_date) AS last_purchase, count(DISTINCT full_date) AS frequency,
         CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS monetary
  FROM sales GROUP BY customer_id),
r AS (SELECT *, (SELECT max(full_date) FROM sales) - last_purchase AS recency_days,
             count(*) OVER () AS n FROM base)
SELECT customer_id, last_purchase, CAST(recency_days AS INTEGER) AS recency_days, frequency, monetary,
       CAST(floor(5 * (row_number() OVER (ORDER BY recency_days DESC NULLS FIRST, customer_id) - 1) / n) + 1 AS INTEGER) AS r_score,
       CAST(floor(5 * (row_number() OVER (ORDER BY frequency NULLS FIRST, customer_id) - 1) / n) + 1 AS INTEGER) AS f_score,
       CAST(floor(5 * (row_number() OVER (ORDER BY monetary NULLS FIRST, customer_id) - 1) / n) + 1 AS INTEGER) AS m_score
FROM r
