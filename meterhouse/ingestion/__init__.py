"""Ingestion of landing files into Bronze: schema validation, the ingest job, and reports on files and attempts."""
