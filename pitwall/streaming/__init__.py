"""Structured Streaming ingestion of landed files into the raw tables."""
