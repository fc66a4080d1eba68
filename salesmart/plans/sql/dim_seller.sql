SELECT * FROM dim_seller
