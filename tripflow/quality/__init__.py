"""Data-quality checks: row accounting, validation of raw records, and reconciliation between datasets."""
