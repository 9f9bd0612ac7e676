"""Trained models, model serialization, and scoring on the executors."""
