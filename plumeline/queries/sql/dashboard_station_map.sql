WITH latest AS (
    SELECT DISTINCT ON (location_id) location_id, measured_at, avg(value) AS pm25, count(*) AS n
    FROM placed_readings
    WHERE parameter = 'pm25' AND measured_at <= TIMESTAMP '2025-03-01'
    GROUP BY location_id, measured_at
    ORDER BY measured_at DESC
)
SELECT location_id, location_name, city, latitude, longitude, measured_at, pm25,
    coalesce(n, 0) AS sensors, risk_score
FROM dim_location
LEFT JOIN latest USING (location_id)
LEFT JOIN risk_bands ON round(pm25, 8) > above AND round(pm25, 8) <= up_to
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
