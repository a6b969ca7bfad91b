SELECT DISTINCT ON (location_id) location_id, location_name, city, country_code, latitude,
    longitude, latitude || ', ' || longitude AS coordinates
FROM stg_measurements
WHERE location_id IS NOT NULL
ORDER BY location_name, city, country_code, latitude, longitude
