SELECT location_id, parameter, hour_start, avg(value) AS hourly_mean, count(*) AS readings
FROM placed_readings
WHERE location_id IS NOT NULL
GROUP BY ALL
