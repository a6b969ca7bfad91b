WITH counts AS (
    SELECT 'stg_id_not_null' AS test_name, count(*) AS failures
    FROM stg_measurements WHERE measurement_id IS NULL
    UNION ALL
    SELECT 'stg_id_unique', count(measurement_id)
    FROM (FROM stg_measurements QUALIFY count(*) OVER (PARTITION BY measurement_id) > 1)
    UNION ALL
    SELECT 'fct_id_unique', count(measurement_id)
    FROM (FROM fct_measurements QUALIFY count(*) OVER (PARTITION BY measurement_id) > 1)
    UNION ALL
    SELECT 'location_id_unique', count(location_id)
    FROM (FROM dim_location QUALIFY count(*) OVER (PARTITION BY location_id) > 1)
    UNION ALL
    SELECT 'pollutant_parameter_unique', count(parameter)
    FROM (FROM dim_pollutant QUALIFY count(*) OVER (PARTITION BY parameter) > 1)
    UNION ALL
    SELECT 'pollutant_category_accepted', count(*) FROM dim_pollutant WHERE category = 'Other'
    UNION ALL
    SELECT 'fct_location_known', count(*)
    FROM fct_measurements ANTI JOIN dim_location USING (location_id)
    UNION ALL
    SELECT 'daily_city_not_null', count(*) FROM agg_city_daily WHERE city IS NULL
    UNION ALL
    SELECT 'daily_risk_accepted', count(*)
    FROM pm25_days WHERE coalesce(risk_score, 0) NOT BETWEEN 1 AND 6
)
SELECT *, failures = 0 AS passed FROM counts
