"""Receivables and payables: invoice registration, settlement, collections and forecasting."""
