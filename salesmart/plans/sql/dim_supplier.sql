SELECT * FROM dim_supplier
