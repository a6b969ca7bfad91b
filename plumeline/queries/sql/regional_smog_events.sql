WITH RECURSIVE bad AS (
    SELECT measured_date, cities.city, country_code, avg_value, lat, lon,
        row_number() OVER (ORDER BY measured_date, cities.city, country_code) AS id
    FROM city_days
    JOIN cities ON cities.city = city_days.city AND country = country_code
    WHERE risk_score >= 4 AND abs(lat) <= 90 AND abs(lon) <= 180
), links AS (
    SELECT a.id AS member, b.id AS other
    FROM bad AS a
    JOIN bad AS b ON abs(a.measured_date - b.measured_date) <= 1
    WHERE round(2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    ))), 6) <= 100
), reachable AS (
    SELECT id, id AS member FROM bad
    UNION
    SELECT id, other FROM reachable JOIN links USING (member)
)
SELECT min(measured_date) AS start_date, arg_min(city, id) AS first_city,
    arg_min(country_code, id) AS first_country_code, max(measured_date) AS end_date,
    count(*) AS city_days, count(DISTINCT (city, country_code)) AS city_count,
    max(avg_value) AS peak_pm25
FROM bad
JOIN (SELECT id, min(member) AS event FROM reachable GROUP BY id) USING (id)
GROUP BY event
