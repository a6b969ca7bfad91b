"""Ingestion transforms for station selection, landed API responses and JSON messages."""
