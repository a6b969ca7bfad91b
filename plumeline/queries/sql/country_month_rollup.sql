SELECT date_trunc('month', measured_date)::DATE AS month_start,
    CASE grouping(country_code, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'world'
    END AS level,
    country_code, city, count(*) AS city_days, avg(avg_value) AS avg_pm25,
    max(avg_value) AS peak_pm25,
    count(*) FILTER (risk_score = 1) AS days_score_1,
    count(*) FILTER (risk_score = 2) AS days_score_2,
    count(*) FILTER (risk_score = 3) AS days_score_3,
    count(*) FILTER (risk_score = 4) AS days_score_4,
    count(*) FILTER (risk_score = 5) AS days_score_5,
    count(*) FILTER (risk_score = 6) AS days_score_6
FROM pm25_days
GROUP BY month_start, ROLLUP (country_code, city)
