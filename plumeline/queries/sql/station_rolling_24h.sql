SELECT location_id, parameter, hour_start, hourly_mean, count(*) OVER last_24 AS hours_24h,
    if(hours_24h >= 18, avg(hourly_mean) OVER last_24, NULL) AS mean_24h,
    if(count(*) OVER last_8 >= 6, avg(hourly_mean) OVER last_8, NULL) AS mean_8h
FROM station_hours
JOIN parameter_catalog USING (parameter)
WHERE who_threshold IS NOT NULL
WINDOW series AS (PARTITION BY location_id, parameter ORDER BY hour_start),
    last_24 AS (series RANGE INTERVAL 23 HOUR PRECEDING),
    last_8 AS (series RANGE INTERVAL 7 HOUR PRECEDING)
