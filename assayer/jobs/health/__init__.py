"""Row-count health checks for tables and loads."""
