"""Tables maintained incrementally through batch upserts."""
