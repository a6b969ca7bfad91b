SELECT pollution_rank, city, country_code, avg_pm25_30d, max_pm25_30d, current_risk_label,
    days_with_data
FROM city_ranking
WHERE pollution_rank <= 10
