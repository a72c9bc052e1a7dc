"""Structured Streaming jobs for ingestion, scoring and monitoring."""
