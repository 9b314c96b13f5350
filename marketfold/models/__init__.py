"""Spark ML estimators, metrics and the model registry."""
