WITH days AS (
    SELECT measured_date, city, country_code, parameter, count(*) AS measurement_count,
        avg(value)::DECIMAL(38, 8) AS mean, round(mean, 2)::DOUBLE AS avg_value,
        max(value) AS max_value, count(*) FILTER (value > who_threshold) AS readings_over
    FROM stg_measurements
    LEFT JOIN parameter_catalog USING (parameter)
    WHERE parameter NOT IN ('temperature', 'humidity')
    GROUP BY ALL
)
SELECT days.* EXCLUDE (mean), risk_score
FROM days
LEFT JOIN risk_bands ON parameter = 'pm25' AND mean > above AND mean <= up_to
