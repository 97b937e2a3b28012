"""PySpark jobs that curate, audit and report on daily healthcare facility snapshots."""
