"""Data quality checks and audits for the feed, the raw table, the sensors and the built models."""
