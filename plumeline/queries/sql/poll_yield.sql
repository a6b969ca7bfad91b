SELECT ingested_at, count(*) AS delivered_rows, count(DISTINCT city) AS cities,
    count(DISTINCT reading) AS readings,
    count(DISTINCT reading) FILTER (ingested_at = first_poll) AS new_readings,
    count(DISTINCT reading) FILTER (
        measured_at <= ingested_at - INTERVAL 20 HOUR OR measured_at > ingested_at
    ) AS outside_lookback
FROM (
    SELECT *, (sensor_id, measured_at, parameter) AS reading,
        min(ingested_at) OVER (PARTITION BY sensor_id, measured_at, parameter) AS first_poll
    FROM polled_deliveries
)
GROUP BY ALL
