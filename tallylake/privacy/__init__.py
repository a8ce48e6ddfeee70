"""PII protection: masked copies for development, and column-level encryption."""
