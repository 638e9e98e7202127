"""Approximate aggregations and model-based checks."""
