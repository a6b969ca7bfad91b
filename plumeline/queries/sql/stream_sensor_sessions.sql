WITH reports AS (
    SELECT sensor_id, measured_at, measured_at - INTERVAL 6 HOUR
        > lag(measured_at) OVER (PARTITION BY sensor_id ORDER BY measured_at) AS after_silence
    FROM raw_deliveries
    WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL
    GROUP BY sensor_id, measured_at
)
SELECT sensor_id, min(measured_at) AS first_seen, max(measured_at) AS last_seen, count(*) AS reports
FROM (
    SELECT *, count(*) FILTER (after_silence) OVER (
        PARTITION BY sensor_id ORDER BY measured_at) AS stretch
    FROM reports
)
GROUP BY sensor_id, stretch
