"""Column expressions for cleaning text and parsing dates and records."""
