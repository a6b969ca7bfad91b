-- Adding zero turns -0.0 into 0.0.
WITH texts AS (
    SELECT ingested_at::DATE AS ingested_date, COLUMNS(*)::VARCHAR
    FROM (
        SELECT * REPLACE (latitude + 0 AS latitude, longitude + 0 AS longitude, value + 0 AS value)
        FROM raw_deliveries
    )
)
SELECT ingested_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count
FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (ingested_date))))
GROUP BY ALL
