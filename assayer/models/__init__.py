"""Lightweight ML models that improve the accuracy of the health checks."""
