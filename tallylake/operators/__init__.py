"""General-purpose DataFrame transformations, all robust to key skew."""
