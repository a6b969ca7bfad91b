-- Readings with a parameter, under the city of their station.
SELECT sensor_id, location_id, parameter, measured_at, measured_date, measured_hour,
    date_trunc('hour', measured_at) AS hour_start, value, unit, station.city, station.country_code
FROM stg_measurements
LEFT JOIN dim_location AS station USING (location_id)
WHERE parameter IS NOT NULL
