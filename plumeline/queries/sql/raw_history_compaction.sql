SELECT * EXCLUDE (ingested_at), min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at, count(*) AS deliveries
FROM raw_deliveries
GROUP BY ALL
