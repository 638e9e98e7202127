"""Subscription expiry calculations."""
