SELECT location_id, measured_date, latitude AS lat, longitude AS lon, avg(value) AS avg_pm25
FROM placed_readings
JOIN dim_location USING (location_id)
WHERE parameter = 'pm25' AND abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
