WITH points AS (
    SELECT (city, country_code, parameter) AS series, measured_date, avg_value
    FROM agg_city_daily
    WHERE city IS NOT NULL
), ties AS (
    SELECT series, sum(t)::BIGINT AS n, sum(t * (t - 1) * (2 * t + 5)) AS tied
    FROM (SELECT series, count(*) AS t FROM points GROUP BY series, avg_value)
    GROUP BY series
), slopes AS (
    SELECT series, sum(sign(b.avg_value - a.avg_value)) AS rises,
        median((b.avg_value - a.avg_value) / (b.measured_date - a.measured_date)) AS slope
    FROM points AS a JOIN points AS b USING (series)
    WHERE a.measured_date < b.measured_date
    GROUP BY series
)
SELECT series[1] AS city, series[2] AS country_code, series[3] AS parameter, n AS days,
    round(slope, 10) AS slope_per_day, coalesce(rises, 0)::BIGINT AS net_rises,
    if(net_rises = 0, 0,
        (net_rises - sign(net_rises)) / sqrt((n * (n - 1) * (2 * n + 5) - tied) / 18)) AS z_score,
    CASE WHEN round(z_score, 8) > 1.96 THEN 'Worsening'
        WHEN round(z_score, 8) < -1.96 THEN 'Improving' ELSE 'Stable' END AS trend
FROM ties LEFT JOIN slopes USING (series)
