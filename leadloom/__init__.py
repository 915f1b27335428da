"""Lead enrichment, campaign attribution and marketing data quality on Apache Spark."""

__version__ = "0.1.0"
