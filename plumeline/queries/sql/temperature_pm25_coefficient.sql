WITH ranked AS (
    SELECT city, round(temperature, 8) AS x, round(pm25_value, 8) AS y,
        rank() OVER (PARTITION BY city ORDER BY x) + count(*) OVER (PARTITION BY city, x) / 2 AS rx,
        rank() OVER (PARTITION BY city ORDER BY y) + count(*) OVER (PARTITION BY city, y) / 2 AS ry
    FROM temperature_pm25_pairs
)
SELECT city, count(*) AS pairs,
    if(pairs >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
    if(pearson IS NOT NULL, corr(rx, ry), NULL) AS spearman
FROM ranked
GROUP BY city
