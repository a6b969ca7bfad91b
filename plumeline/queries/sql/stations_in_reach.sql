SELECT city, country AS country_code, location_id, name AS location_name,
    coordinates.latitude AS latitude, coordinates.longitude AS longitude,
    round(2 * 6371 * asin(sqrt(least(1, try(sin(radians(latitude - lat) / 2) ** 2
        + abs(cos(radians(lat)) * cos(radians(latitude))) * sin(radians(longitude - lon) / 2) ** 2
    )))), 6) AS distance_km
FROM cities, stations
WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND abs(latitude) <= 90 AND abs(longitude) <= 180
    AND distance_km <= 25
