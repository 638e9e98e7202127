"""Streaming monitoring jobs."""
