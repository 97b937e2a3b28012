"""Spark ML models for lapse risk, employee counts and peer groups."""
