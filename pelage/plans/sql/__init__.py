"""What the queries return, stated in plain DuckDB SQL over views named after the tables.

Each module matches the module of queries with the same name. The jobs never run this SQL: it is a
second, unoptimized statement of their results, and the tests hold the two against each other.
"""
