"""The silver layer: one typed, validated row per key, with rejected messages in quarantine."""
