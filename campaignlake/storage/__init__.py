"""Storage for tables, job state and intermediate results."""
