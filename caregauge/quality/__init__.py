"""Data quality checks for source rows that the audit drops, misattributes or double-counts."""
