"""Structured Streaming versions of the ingest, enrichment, summary and alert jobs."""
