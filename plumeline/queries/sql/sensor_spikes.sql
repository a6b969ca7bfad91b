WITH centred AS (
    SELECT *, median(value) OVER same_day AS day_median
    FROM placed_readings
    WINDOW same_day AS (PARTITION BY sensor_id, parameter, measured_date)
    QUALIFY count(*) OVER same_day >= 12
)
SELECT sensor_id, parameter, measured_at, value, day_median,
    median(abs(value - day_median)) OVER (
        PARTITION BY sensor_id, parameter, measured_date) AS day_mad,
    (value - day_median) / (1.4826 * day_mad) AS score
FROM centred
QUALIFY round(day_mad, 8) > 0 AND round(abs(score), 8) > 6
