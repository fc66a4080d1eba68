SELECT customer_id, seller_id, store_id, product_id, date_id, sale_quantity, sale_total_price,
       customer_first_name, customer_last_name, customer_country, seller_first_name, seller_last_name,
       seller_country, store_name, store_city, store_country, product_name, product_category, product_rating,
       product_reviews, product_price, supplier_id, supplier_name, supplier_country, full_date, year_num,
       quarter_num, month_num, month_name, day_name
FROM sales
