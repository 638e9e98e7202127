"""Data quality checks for the production tables."""
