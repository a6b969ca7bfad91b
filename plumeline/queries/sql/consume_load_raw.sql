SELECT ingested_at, city, country_code, location_id, location_name, latitude, longitude, sensor_id,
    parameter, value, unit, measured_at
FROM decoded_messages
WHERE topic = 'readings_raw' AND reason IS NULL
