"""Structured Streaming jobs over raw order lines and the change feed."""
