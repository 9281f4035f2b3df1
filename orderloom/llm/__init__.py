"""Preparing text corpora for language models: filtering, deduplication, formatting and packing."""
