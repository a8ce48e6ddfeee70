"""Lakehouse monitoring: freshness, ingestion, sizes, job metrics, audit logging and lineage."""
