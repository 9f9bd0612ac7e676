"""Data sources: stored tables, CSV files, raw text lines and the raw zone."""
