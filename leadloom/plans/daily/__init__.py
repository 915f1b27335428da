"""The daily job, its backfill, and reports on its output."""
