WITH s AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
                  count(*) AS staging_rows, sum(sale_total_price) AS staging_revenue
           FROM pet_sales_flat WHERE sale_date IS NOT NULL GROUP BY ALL),
f AS (SELECT year_num AS year, month_num AS month, count(*) AS fact_rows, sum(sale_total_price) AS fact_revenue
      FROM sales GROUP BY ALL)
SELECT year, month, coalesce(staging_rows, 0) AS staging_rows,
       CAST(coalesce(staging_revenue, 0) AS DECIMAL(22,2)) AS staging_revenue,
       coalesce(fact_rows, 0) AS fact_rows, CAST(coalesce(fact_revenue, 0) AS DECIMAL(22,2)) AS fact_revenue
FROM s FULL OUTER JOIN f USING (year, month)
