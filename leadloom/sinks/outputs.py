"""Output tables for the load jobs, and helpers to conform records to the leads table schema."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import DataType, StructField, StructType

from leadloom import schemas
from leadloom.errors import ConfigError
from leadloom.schemas import (
    DATE,
    LEADS_TABLE_SCHEMA,
    LONG,
    STRING,
    USER_ID_COLUMN,
    build_schema,
)
from leadloom.sinks.cataloged import CatalogTable
from leadloom.sinks.dated import DatePartitionedTable

_RUN_COUNTER_SCHEMA = build_schema(
    processing_date=DATE, namespace=STRING, name=STRING, value=LONG
)

# Leads table columns that default to null, rather than '' or 0, when missing from the source.
_NULL_DEFAULT_COLUMNS = ("product_interest", "campaign_name", "processing_date")


@dataclass(frozen=True)
class Outputs:
    """The output tables under ``root``.

    The leads table can instead be stored at ``leads_path``, or in the session catalog
    under the name ``leads_table``.
    """

    spark: SparkSession
    root: str
    leads_path: str | None = None
    leads_table: str | None = None

    def __post_init__(self) -> None:
        if self.leads_path and self.leads_table:
            raise ConfigError(
                "give the leads table either a path or a catalog name, not both"
            )

    @property
    def leads(self) -> DatePartitionedTable | CatalogTable:
        """Feed rows and enriched leads from every run, written without a shuffle."""
        if self.leads_table:
            return CatalogTable(
                self.spark, self.leads_table, LEADS_TABLE_SCHEMA, "processing_date"
            )
        path = self.leads_path or f"{self.root}/tables/leads_enriched"
        return DatePartitionedTable(
            self.spark, path, LEADS_TABLE_SCHEMA, "processing_date", compact=False
        )

    @property
    def counters(self) -> DatePartitionedTable:
        """The data-quality counters of every finished run."""
        return self._table(
            "tables/run_counters", _RUN_COUNTER_SCHEMA, "processing_date"
        )

    @property
    def sessions(self) -> DatePartitionedTable:
        """The normalized rows of both feeds."""
        return self._table("tables/sessions", schemas.SESSION_SCHEMA, "load_date")

    @property
    def lead_history(self) -> DatePartitionedTable:
        """The accepted leads of every CRM snapshot."""
        return self._table(
            "tables/lead_history", schemas.LEAD_HISTORY_SCHEMA, "snapshot_date"
        )

    def dead_letters(self, **extra_columns: DataType) -> DatePartitionedTable:
        """Return the NDJSON table of rejected CRM rows, partitioned by run ``date``."""
        schema = build_schema(schemas.DEAD_LETTER_SCHEMA, **extra_columns, date=DATE)
        return self._table("dead-letter", schema, "date", "json")

    def ga4_quarantine(self, **extra_columns: DataType) -> DatePartitionedTable:
        """Return the NDJSON table of invalid GA4 lines, with their raw text preserved."""
        schema = build_schema(
            build_schema(**extra_columns), schemas.INVALID_LINE_SCHEMA
        )
        return self._table("quarantine/ga4", schema, "load_date", "json")

    def create_views(self) -> None:
        """Register the ``leads_enriched``, ``dead_letter`` and ``run_counters`` temporary views."""
        self.leads.read().createOrReplaceTempView("leads_enriched")
        self.dead_letters().read().createOrReplaceTempView("dead_letter")
        self.counters.read().createOrReplaceTempView("run_counters")

    def _table(
        self,
        folder: str,
        schema: StructType,
        date_column: str,
        file_format: str = "parquet",
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.root}/{folder}", schema, date_column, file_format
        )


def to_leads_table(df: DataFrame) -> DataFrame:
    """Conform ``df`` to the leads table schema. A null user ID fails the job."""
    column_exprs = {field.name: _default_value(field) for field in LEADS_TABLE_SCHEMA}
    column_exprs.update({name: col(name) for name in df.columns})
    column_exprs[USER_ID_COLUMN] = coalesce(
        USER_ID_COLUMN, raise_error(f"{USER_ID_COLUMN} must not be null")
    )
    columns = [column_exprs[name].alias(name) for name in LEADS_TABLE_SCHEMA.names]
    return df.select(*columns).to(LEADS_TABLE_SCHEMA)


def _default_value(field: StructField) -> Column:
    if field.name in _NULL_DEFAULT_COLUMNS:
        return lit(None)
    return lit("" if field.dataType == STRING else 0)


def error_timestamp() -> Column:
    """Return the current UTC time as an ISO-8601 literal, so retries write the same value."""
    return lit(datetime.now(UTC).isoformat(timespec="microseconds"))
