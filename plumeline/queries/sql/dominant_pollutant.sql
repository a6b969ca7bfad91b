SELECT measured_date, city, country_code, parameter, avg_who_ratio,
    lead(parameter) OVER standing AS runner_up, count(*) OVER same_day AS pollutants,
    count(*) FILTER (avg_who_ratio > 1) OVER same_day AS pollutants_over
FROM agg_city_daily
WHERE city IS NOT NULL AND avg_who_ratio IS NOT NULL
WINDOW same_day AS (PARTITION BY measured_date, city, country_code),
    standing AS (same_day ORDER BY avg_who_ratio DESC, parameter)
QUALIFY row_number() OVER standing = 1
