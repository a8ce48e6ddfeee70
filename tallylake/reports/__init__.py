"""General ledger reports and master data lookups."""
