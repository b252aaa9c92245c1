"""Data quality checks: key violations, duplicate or misdated receipts, and inconsistent location names."""
