WITH sent AS (
    SELECT *, date_diff('microsecond', lag(measured_at) OVER feed, measured_at) / 36e8 AS silence
    FROM valid_deliveries
    WHERE measured_at <= ingested_at AND ingested_at <= TIMESTAMP '2025-03-01'
    WINDOW feed AS (PARTITION BY city, country_code ORDER BY measured_at)
)
SELECT cities.city, country AS country_code, max(ingested_at) AS last_poll_at,
    max(measured_at) AS newest_at, count(*) FILTER (silence > 20) AS gaps,
    coalesce(sum(silence) FILTER (silence > 20), 0) AS gap_hours,
    coalesce(max(silence) FILTER (silence > 20), 0) AS longest_gap_hours,
    date_diff('microsecond', newest_at, TIMESTAMP '2025-03-01') / 36e8 AS hours_behind,
    CASE WHEN hours_behind <= 20 THEN 'fresh' WHEN hours_behind > 20 THEN 'stale' ELSE 'silent'
    END AS status
FROM cities
LEFT JOIN sent ON sent.city = cities.city AND sent.country_code = country
GROUP BY cities.city, country
