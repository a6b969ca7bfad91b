SELECT msg_key, msg_offset, sensor_id, parameter, measured_at, value, unit
FROM decoded_messages
WHERE topic = 'readings.corrections' AND msg_key IS NOT NULL
    AND coalesce(reason, '') NOT IN ('malformed', 'bad_type')
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY msg_offset DESC, partition_id DESC) = 1
    AND reason IS DISTINCT FROM 'tombstone'
