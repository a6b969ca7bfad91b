WITH days AS (
    SELECT measured_date, city, country_code, parameter, parameter_display_name, parameter_category,
        who_threshold, avg(value)::DECIMAL(38, 8) AS mean, round(mean, 2)::DOUBLE AS avg_value,
        round(min(value)::DECIMAL(38, 8), 2)::DOUBLE AS min_value,
        round(max(value)::DECIMAL(38, 8), 2)::DOUBLE AS max_value,
        round(stddev_samp(value)::DECIMAL(38, 8), 2)::DOUBLE AS stddev_value,
        round(avg(who_exceedance_ratio)::DECIMAL(38, 8), 2)::DOUBLE AS avg_who_ratio,
        count(*) FILTER (exceeds_who_threshold) AS hours_exceeding_who,
        count(*) AS measurement_count
    FROM fct_measurements
    WHERE is_pollutant
    GROUP BY ALL
)
SELECT days.* EXCLUDE (mean), risk_score, risk_label
FROM days
LEFT JOIN risk_bands ON parameter = 'pm25' AND mean > above AND mean <= up_to
