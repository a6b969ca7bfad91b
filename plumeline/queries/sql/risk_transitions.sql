SELECT this.city, this.country_code, prior.risk_score AS from_score, this.risk_score AS to_score,
    count(*) AS transitions,
    transitions / sum(transitions) OVER (PARTITION BY this.city, this.country_code, from_score)
        AS probability
FROM city_days AS this
JOIN city_days AS prior ON prior.city = this.city
    AND prior.country_code IS NOT DISTINCT FROM this.country_code
    AND prior.measured_date = this.measured_date - 1
GROUP BY this.city, this.country_code, from_score, to_score
