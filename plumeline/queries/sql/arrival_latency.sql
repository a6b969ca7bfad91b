WITH delays AS (
    SELECT city, country_code, (epoch_us(min(ingested_at)) - epoch_us(measured_at)) / 6e7 AS delay
    FROM polled_deliveries
    WHERE city IS NOT NULL
    GROUP BY city, country_code, sensor_id, measured_at, parameter
)
SELECT city, country_code, count(*) AS readings, median(delay) AS median_minutes,
    quantile_cont(delay, 0.95) AS p95_minutes, max(delay) AS max_minutes,
    count(*) FILTER (delay > 1200) AS late_readings, count(*) FILTER (delay < 0) AS early_readings
FROM delays
GROUP BY ALL
