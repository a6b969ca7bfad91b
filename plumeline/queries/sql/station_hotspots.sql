WITH recent AS (
    SELECT *, avg(value) OVER (PARTITION BY city, country_code) AS overall
    FROM city_readings
    WHERE parameter = 'pm25' AND measured_date >= DATE '2025-01-30'
)
SELECT city, country_code,
    row_number() OVER (
        PARTITION BY city, country_code ORDER BY round(avg(value), 8) DESC, location_id
    )::INTEGER AS hotspot_rank,
    location_id, count(*) AS readings, avg(value) AS avg_pm25, max(overall) AS city_avg_pm25,
    avg_pm25 / nullif(city_avg_pm25, 0) AS city_ratio
FROM recent
GROUP BY city, country_code, location_id
HAVING readings >= 24
QUALIFY hotspot_rank <= 3
