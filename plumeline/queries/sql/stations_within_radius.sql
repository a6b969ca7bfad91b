SELECT city, country_code, location_id, location_name, distance_km,
    row_number() OVER (
        PARTITION BY city, country_code ORDER BY distance_km, location_id)::INTEGER AS station_rank
FROM stations_in_reach
QUALIFY station_rank <= 10
