"""Column expressions for parsing text fields and computing monetary measures and ratios."""
