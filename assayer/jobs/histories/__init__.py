"""Purchase histories stored as arrays."""
