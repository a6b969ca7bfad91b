WITH winners AS (
    SELECT DISTINCT ON (parameter, if(parameter IS NULL, NULL, (sensor_id, measured_at))) *,
        regexp_replace(strftime(measured_at, '%Y-%m-%d %H:%M:%S.%f'), '(\.000)?000$', '') AS clock
    FROM valid_deliveries
    ORDER BY ingested_at DESC NULLS LAST, value DESC, sensor_id, measured_at, location_id, city,
        country_code, location_name, latitude, longitude, unit
)
SELECT ingested_at, measured_at, measured_at::DATE AS measured_date,
    hour(measured_at)::INTEGER AS measured_hour, city, country_code, location_id, location_name,
    latitude, longitude, sensor_id, parameter, value, unit,
    md5(sensor_id || '|' || clock || '+00|' || parameter) AS measurement_id
FROM winners
