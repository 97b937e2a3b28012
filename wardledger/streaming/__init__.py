"""Structured Streaming jobs. All resume from a checkpoint and never drop late-arriving data."""
