"""Facility record schema, data quality rules and shared views."""
