WITH calendar AS (
    SELECT sensor_id, parameter, unnest(
        generate_series(min(measured_date), max(measured_date), INTERVAL 1 DAY)
    )::DATE AS measured_date
    FROM placed_readings
    GROUP BY sensor_id, parameter
)
SELECT sensor_id, parameter, measured_date, count(value) AS readings,
    count(DISTINCT measured_hour) AS hours_covered, hours_covered / 24 AS completeness,
    hours_covered >= 18 AS is_complete
FROM calendar
LEFT JOIN placed_readings USING (sensor_id, parameter, measured_date)
GROUP BY sensor_id, parameter, measured_date
