"""Test suites for the stacking rule."""
