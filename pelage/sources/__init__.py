"""Readers and writers for input tables, file directories, output tables and the report."""
