"""Batch jobs and the predefined queries that run them on a directory of tables."""
