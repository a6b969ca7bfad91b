-- Each stretch up to a clearing reading holds one alert at most.
WITH marked AS (
    SELECT sensor_id, measured_at, location_id, value,
        count(*) FILTER (value > 55) OVER (series ROWS 2 PRECEDING) = 3 AS third_high,
        min(measured_at) FILTER (value <= 35) OVER (
            series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS closed_at
    FROM stg_measurements
    WHERE parameter = 'pm25'
    WINDOW series AS (PARTITION BY sensor_id ORDER BY measured_at)
), stretches AS (
    SELECT *,
        min(measured_at) FILTER (third_high) OVER (PARTITION BY sensor_id, closed_at) AS opened_at
    FROM marked
)
SELECT sensor_id, opened_at, closed_at, first(location_id ORDER BY measured_at) AS location_id,
    count(*) AS readings, max(value) AS peak_value
FROM stretches
WHERE measured_at >= opened_at AND value > 35
GROUP BY ALL
