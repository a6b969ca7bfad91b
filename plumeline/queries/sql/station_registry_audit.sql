WITH registry AS (
    SELECT location_id AS id, name, coordinates.latitude AS lat, coordinates.longitude AS lon
    FROM stations
)
SELECT location_id, city, country_code, location_name, name AS registered_name,
    if(abs(lat) <= 90 AND abs(lon) <= 180 AND abs(latitude) <= 90 AND abs(longitude) <= 180,
        round(2 * 6371 * asin(sqrt(least(1, sin(radians(latitude - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ** 2
        ))), 6), NULL) AS distance_km,
    CASE WHEN id IS NULL THEN 'unregistered' WHEN distance_km IS NULL THEN 'no_position'
        WHEN distance_km > 0.1 THEN 'moved' WHEN location_name IS DISTINCT FROM name THEN 'renamed'
    END AS finding
FROM dim_location
LEFT JOIN registry ON id = location_id
WHERE finding IS NOT NULL
