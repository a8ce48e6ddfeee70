"""Models trained on accounting data to suggest ledger line corrections and predict late payment."""
