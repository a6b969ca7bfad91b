WITH calendar AS (
    SELECT city, country_code, unnest(
        generate_series(min(measured_date), max(measured_date), INTERVAL 1 DAY)
    )::DATE AS measured_date
    FROM city_days
    GROUP BY city, country_code
), filled AS (
    SELECT city, country_code, measured_date, max(avg_value) AS avg_value
    FROM (FROM calendar UNION ALL BY NAME FROM city_days)
    GROUP BY ALL
)
SELECT *, count(avg_value) OVER (series ROWS 6 PRECEDING) AS days_7d,
    round(avg(avg_value) OVER (series ROWS 6 PRECEDING)::DECIMAL(38, 8), 2)::DOUBLE
        AS moving_avg_7d,
    round(avg(avg_value) OVER (series ROWS 2 PRECEDING)::DECIMAL(38, 8), 2)::DOUBLE
        AS moving_avg_3d
FROM filled
WINDOW series AS (PARTITION BY city, country_code ORDER BY measured_date)
