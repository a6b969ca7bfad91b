SELECT a.city, a.country_code, a.parameter AS parameter_a, b.parameter AS parameter_b,
    count(*) AS hours,
    if(min(a.level) < max(a.level) AND min(b.level) < max(b.level), corr(a.level, b.level), NULL)
        AS pearson
FROM city_hours AS a
JOIN city_hours AS b ON a.city = b.city AND a.country_code IS NOT DISTINCT FROM b.country_code
    AND a.hour_start = b.hour_start AND a.parameter < b.parameter
GROUP BY ALL
HAVING hours >= 24
