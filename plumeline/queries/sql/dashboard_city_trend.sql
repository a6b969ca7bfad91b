WITH weeks AS (
    SELECT city, country_code, date_trunc('week', measured_date)::DATE AS week_start,
        count(*) AS days, round(avg(avg_value)::DECIMAL(38, 8), 2)::DOUBLE AS avg_pm25,
        max(avg_value) AS peak_pm25, count(*) FILTER (trend = 'Worsening') AS worsening_days,
        count(*) FILTER (trend = 'Improving') AS improving_days
    FROM moving_average
    WHERE city IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, round((this.avg_pm25 - prior.avg_pm25)::DECIMAL(38, 8), 2)::DOUBLE AS week_change
FROM weeks AS this
LEFT JOIN weeks AS prior ON prior.city = this.city
    AND prior.country_code IS NOT DISTINCT FROM this.country_code
    AND prior.week_start = this.week_start - 7
