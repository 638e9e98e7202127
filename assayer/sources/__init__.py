"""Data sources and sinks: input tables, result tables and the shared scratch directory."""
