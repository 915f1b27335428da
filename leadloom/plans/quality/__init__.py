"""Data quality checks for source feeds, CRM rows and campaign names."""
