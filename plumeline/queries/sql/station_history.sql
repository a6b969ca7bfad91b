WITH states AS (
    SELECT DISTINCT ON (location_id, ingested_at) location_id, ingested_at, location_name, latitude,
        longitude, (location_name, latitude, longitude) AS state
    FROM raw_deliveries
    WHERE location_id IS NOT NULL AND ingested_at IS NOT NULL
    ORDER BY location_name, latitude, longitude
), changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY location_id ORDER BY ingested_at) AS changed
    FROM states
), versions AS (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY location_id ORDER BY ingested_at)::INTEGER AS version_no
    FROM changes
)
SELECT location_id, version_no, location_name, latitude, longitude, min(ingested_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY location_id ORDER BY version_no) AS valid_to,
    count(*) AS polls, valid_to IS NULL AS is_current
FROM versions
GROUP BY location_id, version_no, location_name, latitude, longitude
