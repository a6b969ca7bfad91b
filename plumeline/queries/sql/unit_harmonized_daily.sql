WITH converted AS (
    SELECT *, CASE parameter WHEN 'no2' THEN 46.01 WHEN 'o3' THEN 48.00 WHEN 'so2' THEN 64.07
        END / 24.45 AS per_ppb,
        value * CASE unit WHEN 'µg/m³' THEN 1 WHEN 'ppb' THEN per_ppb WHEN 'ppm' THEN 1000 * per_ppb
        END AS micrograms
    FROM city_readings
    JOIN parameter_catalog USING (parameter)
    WHERE who_threshold IS NOT NULL
)
SELECT city, country_code, parameter, measured_date, count(micrograms) AS usable_readings,
    count(micrograms) FILTER (unit <> 'µg/m³') AS converted_readings,
    count(*) - count(micrograms) AS unusable_readings, avg(micrograms) AS avg_ugm3,
    round(avg_ugm3, 8) > max(who_threshold) AS exceeds
FROM converted
GROUP BY city, country_code, parameter, measured_date
