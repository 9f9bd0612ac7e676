"""Feature engineering: column roles, fitted statistics and the feature matrix."""
