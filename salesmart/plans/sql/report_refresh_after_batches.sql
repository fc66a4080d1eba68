SELECT report_name, entity, count(*) FILTER (load = 0) AS sales_before, count(*) AS sales_after,
       CAST(sum(sale_total_price) FILTER (load = 0) AS DECIMAL(22,2)) AS revenue_before,
       CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS revenue_after
FROM (
  SELECT 'product_sales_report' AS report_name, CAST(product_id AS VARCHAR) AS entity, load, sale_total_price FROM loaded_fact
  UNION ALL SELECT 'product_quality_report', CAST(product_id AS VARCHAR), load, sale_total_price FROM loaded_fact
  UNION ALL SELECT 'customer_sales_report', CAST(customer_id AS VARCHAR), load, sale_total_price FROM loaded_fact
  UNION ALL SELECT 'store_sales_report', CAST(store_id AS VARCHAR), load, sale_total_price FROM loaded_fact
  UNION ALL SELECT 'supplier_sales_report', CAST(supplier_id AS VARCHAR), load, sale_total_price FROM loaded_fact
  UNION ALL SELECT 'time_sales_report', strftime(full_date, '%Y-%m'), load, sale_total_price FROM loaded_fact)
GROUP BY report_name, entity
HAVING count(*) FILTER (load <> 0) > 0
