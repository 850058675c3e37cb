"""Continuous ingestion of response lines with Structured Streaming."""
