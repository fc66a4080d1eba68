SELECT product_id, product_name, count(*) AS returns, CAST(sum(-sale_quantity) AS BIGINT) AS units_returned,
       CAST(sum(sale_total_price) AS DECIMAL(22,2)) AS refunded
FROM sales WHERE sale_quantity < 0 GROUP BY ALL
