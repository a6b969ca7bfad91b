WITH hours AS (
    SELECT city, country_code, hour_start, max(level) FILTER (parameter = 'pm25') AS p,
        max(level) FILTER (parameter = 'temperature') AS t,
        max(level) FILTER (parameter = 'humidity') AS h
    FROM city_hours
    GROUP BY ALL
    HAVING p + t + h IS NOT NULL
), fits AS (
    SELECT city, country_code, count(*) AS hours,
        if(min(p) < max(p) AND min(t) < max(t) AND min(h) < max(h) AND corr(t, h) ** 2 <= 0.999999,
            1 - corr(t, h) ** 2, NULL) AS unshared,
        (corr(p, t) - corr(p, h) * corr(t, h)) / unshared AS beta_t,
        (corr(p, h) - corr(p, t) * corr(t, h)) / unshared AS beta_h,
        beta_t * stddev_pop(p) / stddev_pop(t) AS temperature_coef,
        beta_h * stddev_pop(p) / stddev_pop(h) AS humidity_coef,
        avg(p) - temperature_coef * avg(t) - humidity_coef * avg(h) AS intercept,
        beta_t * corr(p, t) + beta_h * corr(p, h) AS r_squared
    FROM hours
    GROUP BY city, country_code
)
SELECT city, country_code, hours, intercept, temperature_coef, humidity_coef, r_squared
FROM fits
WHERE hours >= 48
