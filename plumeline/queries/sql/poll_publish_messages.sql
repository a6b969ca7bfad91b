WITH elements AS (
    SELECT sensor_id, make_timestamp(epoch_us(polled_at)) AS ingested_at, unnest(results) AS element
    FROM used_pages
), timed AS (
    SELECT sensor_id, ingested_at, element.value AS value, element.period.datetime_to.utc AS utc,
        if(regexp_full_match(utc, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?'),
            make_timestamp(epoch_us(try_cast(
                regexp_replace(utc, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ))), NULL) AS measured_at
    FROM elements
)
SELECT ingested_at, city, country_code, location_id, location_name, coordinates.latitude,
    coordinates.longitude, sensor_id, parameter.name AS parameter, value, parameter.units AS unit,
    measured_at
FROM stations_within_radius
JOIN stations USING (location_id)
JOIN sensors USING (location_id)
JOIN timed USING (sensor_id)
WHERE sensors.parameter.name IN (SELECT parameter FROM parameter_catalog) AND isfinite(value)
    AND coalesce(measured_at > ingested_at - INTERVAL 20 HOUR AND measured_at <= ingested_at, true)
