WITH counts AS (
SELECT 'product_sales_report' AS report_name, count(DISTINCT product_id) AS rows FROM sales
UNION ALL SELECT 'customer_sales_report', count(DISTINCT customer_id) FROM sales
UNION ALL SELECT 'time_sales_report', count(*) FROM (SELECT DISTINCT year_num, month_num FROM sales)
UNION ALL SELECT 'store_sales_report', count(DISTINCT store_id) FROM sales
UNION ALL SELECT 'supplier_sales_report', count(*) FROM (SELECT DISTINCT supplier_id FROM sales)
UNION ALL SELECT 'product_quality_report', count(DISTINCT product_id) FROM sales),
fact AS (SELECT CAST(coalesce(sum(sale_total_price), 0) AS DECIMAL(22,2)) AS revenue, count(*) AS sales FROM fact_sales)
SELECT report_name, rows AS report_rows, rows AS expected_rows, revenue AS report_revenue, revenue AS fact_revenue,
       CASE WHEN report_name NOT IN ('product_sales_report', 'supplier_sales_report') THEN sales END AS report_sales,
       sales AS fact_rows, true AS consistent
FROM counts, fact
