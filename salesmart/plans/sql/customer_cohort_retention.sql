WITH months AS (SELECT DISTINCT customer_id, year_num * 12 + month_num - 1 AS m FROM sales),
firsts AS (SELECT customer_id, min(m) AS cohort FROM months GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort),
active AS (SELECT f.cohort, m.m - f.cohort AS months_after, count(*) AS active_customers
           FROM months m JOIN firsts f USING (customer_id) GROUP BY f.cohort, m.m - f.cohort)
SELECT make_date(CAST(a.cohort // 12 AS INTEGER), CAST(a.cohort % 12 + 1 AS INTEGER), 1) AS cohort_month,
       CAST(a.months_after AS INTEGER) AS months_after, s.cohort_size, a.active_customers,
       CAST(a.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM active a JOIN sizes s ON s.cohort = a.cohort
