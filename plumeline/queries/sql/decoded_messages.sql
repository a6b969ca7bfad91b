WITH typed AS (
    SELECT *, if(json_type = 'string', token, NULL) AS as_text,
        if(regexp_full_match(token, '-?(0|[1-9]\d*)'), try_cast(token AS BIGINT), NULL) AS as_id,
        if(regexp_full_match(token, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?'),
            try_cast(token AS DOUBLE), NULL) AS as_number,
        if(regexp_full_match(token, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?'),
            make_timestamp(epoch_us(try_cast(
                regexp_replace(token, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ))), NULL) AS as_time
    FROM message_members
), objects AS (
    SELECT topic, partition_id, msg_offset,
        count(*) FILTER (json_type <> 'null' AND field_name IN (
            'ingested_at', 'city', 'country_code', 'location_id', 'location_name', 'latitude',
            'longitude', 'sensor_id', 'parameter', 'value', 'unit', 'measured_at')) AS filled,
        max(as_time) FILTER (field_name = 'ingested_at') AS ingested_at,
        max(as_text) FILTER (field_name = 'city') AS city,
        max(as_text) FILTER (field_name = 'country_code') AS country_code,
        max(as_id) FILTER (field_name = 'location_id') AS location_id,
        max(as_text) FILTER (field_name = 'location_name') AS location_name,
        max(as_number) FILTER (field_name = 'latitude') AS latitude,
        max(as_number) FILTER (field_name = 'longitude') AS longitude,
        max(as_id) FILTER (field_name = 'sensor_id') AS sensor_id,
        max(as_text) FILTER (field_name = 'parameter') AS parameter,
        max(as_number) FILTER (field_name = 'value') AS value,
        max(as_text) FILTER (field_name = 'unit') AS unit,
        max(as_time) FILTER (field_name = 'measured_at') AS measured_at
    FROM typed
    GROUP BY ALL
)
SELECT * EXCLUDE (filled) REPLACE (make_timestamp(epoch_us(sent_at)) AS sent_at),
    CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'tombstone'
        WHEN filled IS NULL THEN 'malformed'
        WHEN filled > list_count([ingested_at, measured_at]) + list_count([location_id, sensor_id])
            + list_count([city, country_code, location_name, parameter, unit])
            + list_count([latitude, longitude, value]) THEN 'bad_type'
        WHEN value IS NULL THEN 'no_value'
    END AS reason
FROM topic_messages
LEFT JOIN objects USING (topic, partition_id, msg_offset)
