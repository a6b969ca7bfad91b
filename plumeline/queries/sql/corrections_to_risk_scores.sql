WITH keyed AS (
    SELECT msg_offset, partition_id, location_id, value, regexp_extract(msg_key,
        '(?s)^(-?(?:0|[1-9]\d*))\|(\d{4}-\d\d-\d\dT[\d:.]+)(Z|[+-]\d\d(?::?\d\d)?)?\|(.*)$',
        ['sensor', 'clock', 'zone', 'name']) AS part
    FROM decoded_messages
    WHERE topic = 'readings.corrections' AND coalesce(reason, '') NOT IN ('malformed', 'bad_type')
), decisions AS (
    SELECT try_cast(part.sensor AS BIGINT) AS sensor_id, location_id, value,
        make_timestamp(epoch_us(try_cast(
            part.clock || coalesce(nullif(part.zone, ''), 'Z') AS TIMESTAMPTZ))) AS measured_at
    FROM keyed
    WHERE regexp_full_match(lower(part.name), '[\pZ\t-\r\x85]*pm25[\pZ\t-\r\x85]*')
        AND sensor_id IS NOT NULL AND measured_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, measured_at ORDER BY msg_offset DESC, partition_id DESC) = 1
), pm25 AS (
    SELECT * FROM stg_measurements WHERE parameter = 'pm25'
), sides AS (
    SELECT location_id, measured_at, value AS earlier, NULL AS later FROM pm25
    UNION ALL
    SELECT location_id, measured_at, NULL, value
    FROM pm25 ANTI JOIN decisions USING (sensor_id, measured_at)
    UNION ALL
    SELECT location_id, measured_at, NULL, value FROM decisions WHERE isfinite(value) AND value >= 0
), days AS (
    SELECT measured_at::DATE AS measured_date, city, country_code,
        count(earlier) AS readings_before, count(later) AS readings_after,
        avg(earlier)::DECIMAL(38, 8) AS mean_before, avg(later)::DECIMAL(38, 8) AS mean_after
    FROM sides LEFT JOIN dim_location USING (location_id)
    GROUP BY ALL
)
SELECT days.* EXCLUDE (mean_before, mean_after), round(mean_before, 2)::DOUBLE AS avg_before,
    round(mean_after, 2)::DOUBLE AS avg_after, a.risk_score AS risk_score_before,
    b.risk_score AS risk_score_after
FROM days
LEFT JOIN risk_bands AS a ON mean_before > a.above AND mean_before <= a.up_to
LEFT JOIN risk_bands AS b ON mean_after > b.above AND mean_after <= b.up_to
