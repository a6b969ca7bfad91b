SELECT DISTINCT ON (sensor_id, polled_at, page) *
FROM measurement_pages
WHERE status = 200
ORDER BY attempt
