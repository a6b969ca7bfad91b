WITH messages AS (
    SELECT partition_id, msg_offset, reason,
        max(sent_at) OVER (PARTITION BY partition_id ORDER BY msg_offset)
            >= TIMESTAMP '2025-03-01' AS after_pause
    FROM decoded_messages
    WHERE topic = 'readings_raw'
), seen AS (
    SELECT *, run_no = 2 OR after_pause = (run_no = 3) AS in_run,
        run_no = 1 AND after_pause AS waiting
    FROM messages, (VALUES (1, 'loader'), (2, 'rebuild'), (3, 'loader')) AS runs(run_no, group_id)
)
SELECT run_no, group_id, partition_id, count(*) FILTER (in_run) AS messages,
    count(*) FILTER (in_run AND reason IS NULL) AS loaded_rows,
    max(msg_offset) FILTER (NOT waiting) + 1 AS next_offset,
    count(*) FILTER (waiting) AS lag_messages
FROM seen
GROUP BY ALL
