SELECT a.location_id, a.measured_date, a.avg_pm25, count(*) AS neighbours,
    median(b.avg_pm25) AS neighbour_median, a.avg_pm25 / nullif(neighbour_median, 0) AS ratio,
    coalesce(round(ratio, 8) NOT BETWEEN 0.5 AND 2, false) AS is_suspect
FROM station_days AS a
JOIN station_days AS b ON a.measured_date = b.measured_date AND a.location_id <> b.location_id
WHERE round(2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
    + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))), 6) <= 25
GROUP BY a.location_id, a.measured_date, a.avg_pm25
HAVING neighbours >= 2
