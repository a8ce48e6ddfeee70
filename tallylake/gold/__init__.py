"""Gold layer: finance marts built from silver, fully materialized and tested."""
