"""Execution plan utilities: hot key handling, skew-resistant windows and lineage truncation."""
