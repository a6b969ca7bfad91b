WITH observed AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER series) AS span,
        lead(hourly_mean) OVER series AS next_mean
    FROM station_hours
    WHERE parameter = 'pm25'
    WINDOW series AS (PARTITION BY location_id ORDER BY hour_start)
)
SELECT location_id, hour_start, hourly_mean AS pm25, readings, false AS is_filled FROM observed
UNION ALL
SELECT location_id, hour_start + to_hours(step),
    (hourly_mean * (span - step) + next_mean * step) / span, 0, true
FROM observed
JOIN range(1, 4) AS steps(step) ON step < span AND span <= 4
