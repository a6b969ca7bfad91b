SELECT parameter, unit, count(*) OVER (PARTITION BY parameter) AS units, count(*) AS readings,
    count(DISTINCT sensor_id) AS sensors, avg(value) AS avg_value,
    readings / sum(readings) OVER (PARTITION BY parameter) AS share,
    readings * (units - 1) AS extra_fact_rows
FROM placed_readings
GROUP BY parameter, unit
QUALIFY units > 1
