SELECT DISTINCT * FROM fct_measurements
