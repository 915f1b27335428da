"""Readers for the raw landing zone, the warehouse tables and the configuration documents."""
