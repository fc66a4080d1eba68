WITH stamped AS (
  SELECT *, max(event_time) OVER (ORDER BY ingest_time RANGE BETWEEN UNBOUNDED PRECEDING
                                  AND INTERVAL 1 MICROSECOND PRECEDING) - INTERVAL 2 HOUR AS watermark
  FROM (SELECT * REPLACE (timezone('UTC', event_time) AS event_time, timezone('UTC', ingest_time) AS ingest_time)
        FROM pos_events)),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingest_time, event_id, event_time, ingest_time,
             store_email NULLS FIRST, seller_email NULLS FIRST, customer_email NULLS FIRST, product_name NULLS FIRST,
             supplier_email NULLS FIRST, sale_quantity NULLS FIRST, unit_price NULLS FIRST,
             sale_total_price NULLS FIRST, event_type NULLS FIRST) AS rn
    FROM stamped) WHERE rn = 1),
hours AS (
  SELECT store_email, date_trunc('hour', event_time) AS window_start,
         date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, count(*) AS events,
         CAST(sum(sale_quantity) AS BIGINT) AS units, CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS revenue
  FROM firsts WHERE NOT coalesce(event_time < watermark, false) GROUP BY ALL),
closings AS (
  SELECT date_trunc('hour', event_time - INTERVAL 2 HOUR) AS closes, min(ingest_time) AS arrived FROM stamped GROUP BY ALL),
ends AS (
  SELECT window_end, min(arrived) AS closed_at FROM (SELECT DISTINCT window_end FROM hours) JOIN closings ON closes >= window_end
  GROUP BY ALL)
SELECT store_email, window_start, window_end, closed_at, events, units, revenue FROM hours JOIN ends USING (window_end)
