"""Readers for raw files, input tables and exported CSV, plus a test data generator."""
