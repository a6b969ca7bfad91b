SELECT DISTINCT ON (sensor_id, measured_at, parameter) sensor_id, measured_at, parameter,
    ingested_at, value
FROM polled_deliveries
WHERE ingested_at <= measured_at + INTERVAL 20 HOUR
ORDER BY ingested_at, value DESC
