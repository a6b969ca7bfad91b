SELECT * FROM valid_deliveries WHERE ingested_at IS NOT NULL AND parameter IS NOT NULL
