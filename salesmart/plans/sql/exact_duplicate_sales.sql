SELECT *, count(*) AS copies FROM pet_sales_flat GROUP BY ALL HAVING count(*) > 1
