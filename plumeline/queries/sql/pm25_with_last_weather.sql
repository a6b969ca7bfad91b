WITH weather AS (
    SELECT location_id, parameter, measured_at AS seen_at, avg(value) AS level
    FROM placed_readings
    WHERE parameter IN ('temperature', 'humidity')
    GROUP BY ALL
)
SELECT sensor_id, measured_at, reading.location_id, value AS pm25,
    max(seen_at) FILTER (weather.parameter = 'temperature') AS temperature_at,
    arg_max(level, seen_at) FILTER (weather.parameter = 'temperature') AS temperature,
    max(seen_at) FILTER (weather.parameter = 'humidity') AS humidity_at,
    arg_max(level, seen_at) FILTER (weather.parameter = 'humidity') AS humidity
FROM placed_readings AS reading
LEFT JOIN weather ON weather.location_id = reading.location_id
    AND seen_at BETWEEN measured_at - INTERVAL 3 HOUR AND measured_at
WHERE reading.parameter = 'pm25'
GROUP BY ALL
