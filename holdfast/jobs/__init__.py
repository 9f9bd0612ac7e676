"""Batch jobs that write files and tables. Each takes its paths as arguments."""
