"""Structured Streaming versions of the ingest and totals jobs."""
