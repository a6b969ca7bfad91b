SELECT daily.measured_date, daily.city, daily.country_code, daily.parameter, parameter_display_name,
    parameter_category, who_threshold, avg_value, min_value, max_value, stddev_value, median_value,
    p95_value, avg_who_ratio, hours_exceeding_who, measurement_count, risk_score, risk_label
FROM agg_city_daily AS daily
LEFT JOIN daily_percentiles AS other ON daily.measured_date = other.measured_date
    AND daily.parameter = other.parameter AND daily.city IS NOT DISTINCT FROM other.city
    AND daily.country_code IS NOT DISTINCT FROM other.country_code
