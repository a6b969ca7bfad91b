SELECT DISTINCT ON (sensor_id, parameter) sensor_id, parameter, measured_at, ingested_at,
    location_id, value, unit, exceeds_who_threshold
FROM fct_measurements
WHERE parameter IS NOT NULL
ORDER BY measured_at DESC
