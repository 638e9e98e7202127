"""Jobs that build and repair purchase tables."""
