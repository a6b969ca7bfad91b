WITH judged AS (
    SELECT *, CASE WHEN value IS NULL THEN 'null_value' WHEN NOT isfinite(value) THEN 'not_finite'
        WHEN value < 0 THEN 'negative_value' WHEN measured_at IS NULL THEN 'no_time'
        WHEN sensor_id IS NULL THEN 'no_sensor' END AS reason
    FROM normalized_deliveries
), placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY reason, parameter, if(parameter IS NULL, NULL, (sensor_id, measured_at))
        ORDER BY ingested_at DESC NULLS LAST) AS place
    FROM judged
)
SELECT ingested_at::DATE AS ingested_date, parameter,
    coalesce(reason, if(place = 1, 'kept', 'superseded')) AS outcome, count(*) AS row_count
FROM placed
GROUP BY ALL
