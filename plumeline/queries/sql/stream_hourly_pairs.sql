SELECT city, country_code, date_trunc('hour', measured_at) AS hour_start,
    avg(value) FILTER (parameter = 'temperature') AS temperature,
    avg(value) FILTER (parameter = 'pm25') AS pm25_value,
    count(*) FILTER (parameter = 'temperature') AS temperature_readings,
    count(*) FILTER (parameter = 'pm25') AS pm25_readings
FROM stg_measurements
WHERE city IS NOT NULL
GROUP BY ALL
HAVING temperature_readings > 0 AND pm25_readings > 0
