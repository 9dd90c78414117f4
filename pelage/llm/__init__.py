"""Operators that prepare a text corpus for training language models.

``queries`` applies each operator to a directory of tables. Nothing outside this package depends on it.
"""
