WITH in_range AS (
    SELECT lat, lon, i::INTEGER AS lat_index, j::INTEGER AS lon_index,
        round(2 * 6371 * asin(sqrt(least(1, sin(radians(i / 10 - lat) / 2) ** 2
            + cos(radians(lat)) * cos(radians(i / 10)) * sin(radians(j / 10 - lon) / 2) ** 2
        ))), 6) AS distance
    FROM (SELECT DISTINCT lat, lon FROM station_days)
    JOIN range(-900, 901) AS parallels(i) ON abs(i / 10 - lat) < 0.2,
        range(-1800, 1800) AS meridians(j)
    WHERE distance <= 15
)
SELECT measured_date, lat_index, lon_index, count(*) AS stations,
    sum(avg_pm25 / greatest(distance, 1) ** 2) / sum(1 / greatest(distance, 1) ** 2) AS pm25
FROM station_days
JOIN in_range USING (lat, lon)
GROUP BY ALL
