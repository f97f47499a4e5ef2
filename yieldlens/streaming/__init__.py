"""Structured Streaming ingestion of landed rows into keyed snapshot tables."""
