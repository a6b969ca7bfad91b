-- The raw table with its instants as UTC clock times.
SELECT * REPLACE (
    make_timestamp(epoch_us(ingested_at)) AS ingested_at,
    make_timestamp(epoch_us(measured_at)) AS measured_at)
FROM raw_measurements
