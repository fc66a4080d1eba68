WITH days AS (SELECT DISTINCT customer_id, full_date FROM sales),
gaps AS (SELECT customer_id, full_date - lag(full_date) OVER (PARTITION BY customer_id ORDER BY full_date) AS gap
         FROM days)
SELECT customer_id, count(*) AS purchase_days, CAST(avg(gap) AS DOUBLE) AS mean_gap_days,
       CAST(median(gap) AS DOUBLE) AS median_gap_days
FROM gaps GROUP BY customer_id HAVING count(*) >= 2
