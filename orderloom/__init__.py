"""Orderloom: a retail sales warehouse and its analytics, written as Spark jobs."""

__version__ = "0.1.0"
