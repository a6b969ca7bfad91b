SELECT DISTINCT parameter, unit, coalesce(display_name, parameter) AS display_name,
    coalesce(listed.category, 'Other') AS category, who_threshold,
    listed.category IS DISTINCT FROM 'Meteorological' AS is_pollutant
FROM stg_measurements
LEFT JOIN parameter_catalog AS listed USING (parameter)
