"""Reports on at-risk customers, historical runs and models."""
