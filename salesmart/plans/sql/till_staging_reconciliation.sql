WITH first_arrivals AS (
  SELECT store_email, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS sale_day, sale_total_price FROM pos_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_time NULLS FIRST, event_time NULLS FIRST,
    store_email NULLS FIRST, seller_email NULLS FIRST, customer_email NULLS FIRST, product_name NULLS FIRST,
    supplier_email NULLS FIRST, sale_quantity NULLS FIRST, unit_price NULLS FIRST, sale_total_price NULLS FIRST, event_type NULLS FIRST) = 1),
both_feeds AS (
  SELECT store_email, sale_day, sale_total_price AS till, NULL AS file, 1 AS is_till FROM first_arrivals
  UNION ALL
  SELECT store_email, sale_date, NULL, sale_total_price, 0 FROM pet_sales_flat
  WHERE sale_date BETWEEN (SELECT min(sale_day) FROM first_arrivals) AND (SELECT max(sale_day) FROM first_arrivals))
SELECT store_email, sale_day, count(*) FILTER (is_till = 1) AS till_sales, count(*) FILTER (is_till = 0) AS staging_sales,
       CAST(coalesce(sum(till), 0) AS DECIMAL(22,2)) AS till_revenue, CAST(coalesce(sum(file), 0) AS DECIMAL(22,2)) AS staging_revenue,
       CAST(coalesce(sum(till), 0) - coalesce(sum(file), 0) AS DECIMAL(22,2)) AS revenue_gap
FROM both_feeds GROUP BY ALL
