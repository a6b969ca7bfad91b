SELECT city, country_code,
    time_bucket(INTERVAL 6 HOUR, measured_at) - to_hours(earlier) AS window_start,
    window_start + INTERVAL 24 HOUR AS window_end, count(*) AS readings, avg(value) AS avg_pm25,
    max(value) AS max_pm25, round(avg_pm25, 8) > 15 AS exceeds
FROM stg_measurements, range(0, 24, 6) AS shifts(earlier)
WHERE parameter = 'pm25' AND city IS NOT NULL
GROUP BY city, country_code, window_start
