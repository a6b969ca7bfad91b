SELECT topic, field_name, json_type, count(*) AS messages,
    make_timestamp(epoch_us(min(sent_at))) AS first_sent_at,
    make_timestamp(epoch_us(max(sent_at))) AS last_sent_at,
    field_name IN ('ingested_at', 'city', 'country_code', 'location_id', 'location_name',
        'latitude', 'longitude', 'sensor_id', 'parameter', 'value', 'unit', 'measured_at'
    ) AS declared
FROM message_members
WHERE field_name IS NOT NULL
GROUP BY topic, field_name, json_type
