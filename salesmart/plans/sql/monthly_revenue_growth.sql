WITH t AS (SELECT year_num, month_num, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS revenue,
                  year_num * 12 + month_num - 1 AS idx FROM sales GROUP BY year_num, month_num)
SELECT a.year_num, a.month_num, a.revenue, b.revenue AS prev_revenue,
       CAST(a.revenue - b.revenue AS DECIMAL(22,2)) AS change,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM t a LEFT JOIN t b ON b.idx = a.idx - 1
