"""Campaign cost and performance reports."""
