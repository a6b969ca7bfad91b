WITH over_threshold AS (
    SELECT *, measured_date - row_number() OVER (
        PARTITION BY city, country_code, parameter ORDER BY measured_date)::INTEGER AS episode
    FROM agg_city_daily
    WHERE city IS NOT NULL AND avg_value > who_threshold
)
SELECT city, country_code, parameter, min(measured_date) AS start_date,
    max(measured_date) AS end_date, count(*) AS days, max(avg_value) AS peak_value,
    first(measured_date ORDER BY avg_value DESC, measured_date) AS peak_date,
    avg(avg_value) AS mean_value
FROM over_threshold
GROUP BY city, country_code, parameter, episode
