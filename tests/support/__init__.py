"""Test helpers: synthetic tables, NumPy reference implementations of the jobs, and result assertions."""
