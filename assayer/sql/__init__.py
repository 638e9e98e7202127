"""Tools for SQL users: test queries against named inputs and call custom rules from SQL."""
