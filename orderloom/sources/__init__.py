"""Readers and writers: order files, the raw zone, stored tables, exports and SQL databases."""
