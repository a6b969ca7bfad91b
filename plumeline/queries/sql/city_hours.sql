SELECT city, country_code, parameter, hour_start, avg(value) AS mean, round(mean, 8) AS level
FROM city_readings
GROUP BY ALL
