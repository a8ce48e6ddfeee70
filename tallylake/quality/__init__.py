"""Data quality: quarantine tables, their reports, and quality gates for the gold layer."""
