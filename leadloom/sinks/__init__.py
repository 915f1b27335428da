"""Output tables. Writes can be retried without creating duplicate rows."""
