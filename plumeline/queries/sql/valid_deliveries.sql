SELECT *
FROM normalized_deliveries
WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND isfinite(value) AND value >= 0
