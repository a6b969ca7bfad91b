WITH gaps AS (
    SELECT sensor_id, parameter,
        lag(measured_at) OVER (PARTITION BY sensor_id, parameter ORDER BY measured_at) AS gap_start,
        measured_at AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap
    FROM placed_readings
    QUALIFY gap IS NOT NULL
), rhythm AS (
    SELECT DISTINCT ON (sensor_id, parameter) sensor_id, parameter, gap AS usual
    FROM gaps
    GROUP BY sensor_id, parameter, gap
    ORDER BY count(*) DESC, gap
)
SELECT sensor_id, parameter, gap_start, gap_end, gap / 6e7 AS gap_minutes,
    usual / 6e7 AS usual_step_minutes
FROM gaps
JOIN rhythm USING (sensor_id, parameter)
WHERE gap > 3 * usual
