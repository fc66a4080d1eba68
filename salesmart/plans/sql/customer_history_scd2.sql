WITH r AS (
  SELECT customer_email AS email, sale_date, id, customer_first_name AS first_name, customer_last_name AS last_name,
         customer_age AS age, customer_country AS country, customer_postal_code AS postal_code
  FROM pet_sales_flat WHERE customer_email IS NOT NULL AND sale_date IS NOT NULL),
o AS (
  SELECT *, row_number() OVER w AS pos,
         lag(first_name) OVER w AS p1, lag(last_name) OVER w AS p2, lag(age) OVER w AS p3,
         lag(country) OVER w AS p4, lag(postal_code) OVER w AS p5
  FROM r WINDOW w AS (PARTITION BY email ORDER BY sale_date, id NULLS FIRST, first_name NULLS FIRST,
                      last_name NULLS FIRST, age NULLS FIRST, country NULLS FIRST, postal_code NULLS FIRST)),
f AS (
  SELECT *, CASE WHEN pos = 1 OR first_name IS DISTINCT FROM p1 OR last_name IS DISTINCT FROM p2
                   OR age IS DISTINCT FROM p3 OR country IS DISTINCT FROM p4 OR postal_code IS DISTINCT FROM p5
            THEN 1 ELSE 0 END AS starts FROM o),
v AS (SELECT *, sum(starts) OVER (PARTITION BY email ORDER BY pos) AS version FROM f),
g AS (SELECT email, version, first(first_name) AS first_name, first(last_name) AS last_name, first(age) AS age,
             first(country) AS country, first(postal_code) AS postal_code, min(sale_date) AS valid_from
      FROM v GROUP BY email, version)
SELECT email, CAST(version AS INTEGER) AS version, first_name, last_name, age, country, postal_code, valid_from,
       lead(valid_from) OVER (PARTITION BY email ORDER BY version) AS valid_to,
       lead(version) OVER (PARTITION BY email ORDER BY version) IS NULL AS is_current
FROM g
