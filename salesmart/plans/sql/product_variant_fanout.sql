SELECT product_name, supplier_email, count(*) AS variants, sum(n) AS sales, sum(n) * (count(*) - 1) AS extra_fact_rows
FROM (SELECT product_name, supplier_email, product_brand, product_color, product_size, count(*) AS n
      FROM pet_sales_flat WHERE product_name IS NOT NULL AND supplier_email IS NOT NULL GROUP BY ALL)
GROUP BY product_name, supplier_email HAVING count(*) >= 2
