"""Data quality checks for raw, cleaned, revised and published data."""
