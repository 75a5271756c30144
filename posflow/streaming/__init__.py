"""Structured Streaming ingestion of landed uploads."""
