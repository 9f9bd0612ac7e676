"""Output sinks: CSV files, the prediction archive, and append-only and merged tables."""
