WITH versions AS (
  SELECT CAST(row_number() OVER (ORDER BY load) - 1 AS INTEGER) AS version, load
  FROM (SELECT 0 AS load UNION SELECT batch_id FROM pet_sales_batches WHERE batch_id IS NOT NULL))
SELECT version, nullif(v.load, 0) AS batch_id, CAST(year(full_date) AS INTEGER) AS year_num,
       CAST(month(full_date) AS INTEGER) AS month_num, count(*) AS total_orders,
       CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS total_revenue, count(*) FILTER (f.load = v.load) AS orders_added
FROM versions v JOIN loaded_fact f ON f.load <= v.load
GROUP BY ALL
