WITH reach AS (
    SELECT city, country_code, count(*) AS stations FROM stations_in_reach GROUP BY ALL
)
SELECT city, country_code, coalesce(max(reach.stations), 0) AS stations_in_reach,
    count(DISTINCT location_id) AS stations_polled, count(listed.parameter) AS sensors_allowed,
    count(sensor_id) - count(listed.parameter) AS sensors_refused,
    count(DISTINCT listed.parameter) AS parameters,
    count(*) FILTER (listed.parameter = 'pm25') > 0 AS has_pm25
FROM (SELECT city, country AS country_code FROM cities)
LEFT JOIN reach USING (city, country_code)
LEFT JOIN stations_within_radius USING (city, country_code)
LEFT JOIN sensors USING (location_id)
LEFT JOIN parameter_catalog AS listed ON sensors.parameter.name = listed.parameter
GROUP BY city, country_code
