WITH compared AS (
    SELECT location_id, sensor_id, round(avg(value), 8) AS own, median(own) OVER beside AS target
    FROM placed_readings
    WHERE parameter = 'pm25' AND location_id IS NOT NULL
    GROUP BY location_id, sensor_id, hour_start
    WINDOW beside AS (PARTITION BY location_id, hour_start)
    QUALIFY count(*) OVER beside >= 3
), fits AS (
    SELECT location_id, sensor_id, regr_intercept(target, own) AS a, regr_slope(target, own) AS b
    FROM compared
    GROUP BY ALL
    HAVING min(own) < max(own)
)
SELECT location_id, sensor_id, count(*) AS hours, round(a, 6) AS intercept, round(b, 6) AS slope,
    round(sqrt(avg((own - target) ** 2)), 6) AS rmse_before,
    round(sqrt(avg((a + b * own - target) ** 2)), 6) AS rmse_after
FROM compared
LEFT JOIN fits USING (location_id, sensor_id)
GROUP BY location_id, sensor_id, a, b
HAVING hours >= 24
