"""Batch jobs: curation, the expiry sweep, the state report and supporting jobs."""
