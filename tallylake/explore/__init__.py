"""Analyst tools: table previews, exports and ad hoc SQL across the lakehouse."""
