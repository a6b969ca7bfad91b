WITH standings AS (
    SELECT as_of, city, country_code,
        round(avg(avg_value)::DECIMAL(38, 8), 2)::DOUBLE AS avg_pm25_30d,
        count(*) AS days_with_data,
        rank() OVER (PARTITION BY as_of ORDER BY avg_pm25_30d DESC)::INTEGER AS pollution_rank
    FROM (SELECT DISTINCT measured_date AS as_of FROM city_days)
    JOIN city_days ON measured_date BETWEEN as_of - 30 AND as_of
    GROUP BY as_of, city, country_code
)
SELECT this.*, prior.pollution_rank - this.pollution_rank AS rank_change
FROM standings AS this
LEFT JOIN standings AS prior ON prior.city = this.city
    AND prior.country_code IS NOT DISTINCT FROM this.country_code AND prior.as_of = this.as_of - 1
