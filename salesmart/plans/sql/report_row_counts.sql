SELECT 'product_sales_report' AS report_name, count(DISTINCT product_id) AS rows FROM sales
UNION ALL SELECT 'customer_sales_report', count(DISTINCT customer_id) FROM sales
UNION ALL SELECT 'time_sales_report', count(*) FROM (SELECT DISTINCT year_num, month_num FROM sales)
UNION ALL SELECT 'store_sales_report', count(DISTINCT store_id) FROM sales
UNION ALL SELECT 'supplier_sales_report', count(*) FROM (SELECT DISTINCT supplier_id FROM sales)
UNION ALL SELECT 'product_quality_report', count(DISTINCT product_id) FROM sales
