SELECT city, country_code, parameter, isodow(measured_date) > 5 AS is_weekend, measured_hour,
    count(*) AS readings, count(DISTINCT measured_date) AS days, avg(value) AS avg_value,
    avg(value) / nullif(max(overall), 0) AS relative_level
FROM (
    SELECT *, avg(value) OVER (PARTITION BY city, country_code, parameter) AS overall
    FROM city_readings
)
GROUP BY ALL
