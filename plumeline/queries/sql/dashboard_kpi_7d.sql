SELECT DISTINCT ON (this.city, this.country_code) this.city, this.country_code, this.measured_date,
    (DATE '2025-03-01' - this.measured_date)::INTEGER AS age_days, this.avg_value,
    this.moving_avg_7d, this.risk_label, this.trend,
    round((this.moving_avg_7d / 15)::DECIMAL(38, 8), 2)::DOUBLE AS who_ratio_7d,
    round((this.moving_avg_7d - prior.moving_avg_7d)::DECIMAL(38, 8), 2)::DOUBLE AS change_7d
FROM moving_average AS this
LEFT JOIN moving_average AS prior ON prior.city = this.city
    AND prior.country_code IS NOT DISTINCT FROM this.country_code
    AND prior.measured_date = this.measured_date - 7
WHERE this.city IS NOT NULL AND this.measured_date <= DATE '2025-03-01'
ORDER BY this.measured_date DESC
