SELECT location_id, hour_start, count(*) AS readings,
    avg(value) FILTER (parameter = 'pm25') AS avg_pm25,
    avg(value) FILTER (parameter = 'pm10') AS avg_pm10,
    avg(value) FILTER (parameter = 'pm1') AS avg_pm1,
    avg(value) FILTER (parameter = 'pm4') AS avg_pm4,
    avg(value) FILTER (parameter = 'no2') AS avg_no2,
    avg(value) FILTER (parameter = 'no') AS avg_no,
    avg(value) FILTER (parameter = 'nox') AS avg_nox,
    avg(value) FILTER (parameter = 'o3') AS avg_o3,
    avg(value) FILTER (parameter = 'so2') AS avg_so2,
    avg(value) FILTER (parameter = 'co') AS avg_co,
    avg(value) FILTER (parameter = 'co2') AS avg_co2,
    avg(value) FILTER (parameter = 'bc') AS avg_bc,
    avg(value) FILTER (parameter = 'temperature') AS avg_temperature,
    avg(value) FILTER (parameter = 'humidity') AS avg_humidity
FROM placed_readings
JOIN parameter_catalog USING (parameter)
WHERE location_id IS NOT NULL
GROUP BY ALL
