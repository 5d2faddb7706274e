"""Continuous ingestion of sale lines with Structured Streaming."""
