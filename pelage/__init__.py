"""Photo embedding and linear classifier search on Spark."""

__version__ = "0.1.0"
