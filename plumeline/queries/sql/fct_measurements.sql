SELECT measurement_id, sensor_id, location_id, parameter, measured_at, measured_date, measured_hour,
    ingested_at, station.city, station.country_code, station.location_name, station.latitude,
    station.longitude, display_name AS parameter_display_name, category AS parameter_category,
    who_threshold, is_pollutant, value, reading.unit,
    coalesce(value > who_threshold, false) AS exceeds_who_threshold,
    round((value / who_threshold)::DECIMAL(38, 8), 2)::DOUBLE AS who_exceedance_ratio
FROM stg_measurements AS reading
LEFT JOIN dim_location AS station USING (location_id)
LEFT JOIN dim_pollutant USING (parameter)
