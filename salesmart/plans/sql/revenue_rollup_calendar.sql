SELECT CASE grouping(year_num, quarter_num, month_num) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
       year_num, quarter_num, month_num, count(*) AS orders, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS revenue
FROM sales GROUP BY ROLLUP (year_num, quarter_num, month_num)
