"""Data quality checks for the source sheets. Audits never modify the cleaned tables."""
