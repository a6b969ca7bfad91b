WITH polls AS (
    SELECT sensor_id, measured_at, parameter, ingested_at, max(value) AS level,
        level <> lag(level) OVER (
            PARTITION BY sensor_id, measured_at, parameter ORDER BY ingested_at) AS revised
    FROM polled_deliveries
    GROUP BY sensor_id, measured_at, parameter, ingested_at
)
SELECT sensor_id, measured_at, parameter, count(*) AS polls, count(*) FILTER (revised) AS revisions,
    arg_min(level, ingested_at) AS first_value, arg_max(level, ingested_at) AS final_value,
    max(ingested_at) FILTER (revised) AS last_revised_at
FROM polls
GROUP BY ALL
HAVING revisions > 0
