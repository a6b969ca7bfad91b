SELECT * FROM pm25_days WHERE city IS NOT NULL
