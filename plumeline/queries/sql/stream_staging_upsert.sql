SELECT * FROM stg_measurements
