"""Continuous ingestion of register sheets with Structured Streaming."""
