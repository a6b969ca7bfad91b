"""Air quality ingestion, modelling and analytics on Apache Spark."""
