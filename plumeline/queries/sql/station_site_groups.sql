WITH RECURSIVE positions AS (
    SELECT location_id, coordinates.latitude AS lat, coordinates.longitude AS lon
    FROM stations
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
), links AS (
    SELECT a.location_id AS member, b.location_id AS other
    FROM positions AS a, positions AS b
    WHERE round(2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    ))), 6) <= 0.5
), reachable AS (
    SELECT location_id, location_id AS member FROM stations
    UNION
    SELECT location_id, other FROM reachable JOIN links USING (member)
)
SELECT location_id, min(member) AS site_id, count(*) AS site_size FROM reachable GROUP BY ALL
