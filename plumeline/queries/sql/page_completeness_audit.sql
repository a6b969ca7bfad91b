WITH asked AS (
    SELECT sensor_id, polled_at, count(DISTINCT page) AS pages_asked,
        count(DISTINCT (page, attempt)) FILTER (status <> 200) AS failed_attempts
    FROM measurement_pages
    GROUP BY ALL
), answered AS (
    SELECT sensor_id, polled_at, count(*) AS used, sum(len(results)) AS received,
        first(meta.found ORDER BY page) AS found
    FROM used_pages
    GROUP BY ALL
)
SELECT sensor_id, make_timestamp(epoch_us(polled_at)) AS polled_at, coalesce(used, 0) AS pages_ok,
    failed_attempts, coalesce(received, 0)::BIGINT AS results_received,
    if(regexp_full_match(found, '\d{1,18}'), try_cast(found AS BIGINT), NULL) AS results_claimed,
    CASE WHEN pages_ok < pages_asked THEN 'failed' WHEN results_claimed IS NULL THEN 'unknown'
        WHEN results_received < results_claimed THEN 'short' ELSE 'complete'
    END AS outcome
FROM asked
LEFT JOIN answered USING (sensor_id, polled_at)
