"""Ingestion jobs that load each data source into its own table."""
