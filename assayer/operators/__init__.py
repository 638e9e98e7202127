"""DataFrame-to-DataFrame operators: the checks, transforms and tests used to build jobs."""
