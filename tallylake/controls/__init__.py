"""Accounting controls that run on the current source records, before any cleansing."""
