SELECT topic, date_trunc('hour', sent_at) AS hour_start, count(*) AS messages,
    count(*) FILTER (reason IS NULL) AS good,
    count(*) FILTER (reason = 'tombstone') AS tombstones,
    count(*) FILTER (reason = 'malformed') AS malformed,
    count(*) FILTER (reason = 'bad_type') AS bad_type,
    count(*) FILTER (reason = 'no_value') AS no_value,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM decoded_messages
GROUP BY ALL
