"""Data quality checks and profiling for source files, raw records, feature files and published results."""
