"""Data quality reports on records, loads and file deliveries."""
