WITH sent AS (
    SELECT ingested_at, sensor_id, measured_at FROM consume_load_raw WHERE ingested_at IS NOT NULL
), loaded AS (
    SELECT ingested_at, sensor_id, measured_at FROM raw_deliveries WHERE value IS NOT NULL
), missing AS (
    FROM sent EXCEPT ALL FROM loaded
), surplus AS (
    FROM loaded EXCEPT ALL FROM sent
), polls AS (
    SELECT ingested_at, count(*) AS topic_rows,
        (SELECT count(*) FROM loaded WHERE ingested_at = sent.ingested_at) AS table_rows,
        (SELECT count(*) FROM missing WHERE ingested_at = sent.ingested_at) AS missing_rows,
        (SELECT count(*) FROM surplus WHERE ingested_at = sent.ingested_at) AS surplus_rows
    FROM sent
    GROUP BY ingested_at
)
SELECT *, CASE WHEN table_rows = 0 THEN 'not_loaded'
    WHEN missing_rows = 0 AND surplus_rows = 0 THEN 'match' ELSE 'differs' END AS outcome
FROM polls
