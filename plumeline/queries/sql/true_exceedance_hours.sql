WITH compared AS (
    SELECT *, value > who_threshold AS is_over, round(avg(value) OVER (
        PARTITION BY city, country_code, parameter, hour_start), 8) > who_threshold AS mean_is_over
    FROM city_readings
    JOIN parameter_catalog USING (parameter)
    WHERE who_threshold IS NOT NULL
)
SELECT city, country_code, parameter, measured_date,
    count(DISTINCT measured_hour) AS hours_with_data,
    count(DISTINCT measured_hour) FILTER (mean_is_over) AS hours_mean_over,
    count(DISTINCT measured_hour) FILTER (is_over) AS hours_any_over,
    count(*) FILTER (is_over) AS readings_over
FROM compared
GROUP BY ALL
