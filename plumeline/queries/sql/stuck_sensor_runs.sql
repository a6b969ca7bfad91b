WITH numbered AS (
    SELECT *, lead(measured_at) OVER series IS NULL AS is_last, row_number() OVER series
        - row_number() OVER (PARTITION BY sensor_id, parameter, value ORDER BY measured_at) AS run
    FROM placed_readings
    WINDOW series AS (PARTITION BY sensor_id, parameter ORDER BY measured_at)
)
SELECT sensor_id, parameter, min(measured_at) AS run_start, max(measured_at) AS run_end, value,
    count(*) AS readings, bool_or(is_last) AS is_ongoing
FROM numbered
GROUP BY sensor_id, parameter, value, run
HAVING readings >= 6 AND run_end >= run_start + INTERVAL 6 HOUR
