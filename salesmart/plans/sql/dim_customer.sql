SELECT * FROM dim_customer
