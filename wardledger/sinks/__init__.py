"""Table and file writers that are safe to retry after a failure."""
