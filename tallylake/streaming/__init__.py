"""Structured Streaming jobs for bronze ingestion and incremental table updates."""
