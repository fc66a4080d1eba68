WITH m AS (SELECT store_id, year_num, month_num, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS revenue
           FROM sales GROUP BY ALL)
SELECT store_id, year_num, month_num, revenue,
       CAST(sum(revenue) OVER (PARTITION BY store_id ORDER BY year_num, month_num
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS cumulative_revenue
FROM m
