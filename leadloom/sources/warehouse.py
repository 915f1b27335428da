"""Readers for the warehouse, a directory with one Parquet table (``NAME.parquet``) per input."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadloom.bounded import broadcast_if_small, collect_config, distinct_dates
from leadloom.errors import ConfigError
from leadloom.operators.crm import get_accepted_leads, deduplicate_leads_by_user
from leadloom.operators.sessions import normalize_adobe, normalize_ga4
from leadloom.rules import LeadRules, RuleVersion
from leadloom.schemas import WAREHOUSE_TABLES
from leadloom.sources.landing import STREAM_BATCH_BYTES

# The run date for warehouse queries that do not specify one.
DEFAULT_RUN_DATE = date(2025, 3, 31)


@dataclass(frozen=True)
class Warehouse:
    """Readers for the tables in :data:`leadloom.schemas.WAREHOUSE_TABLES`.

    Streams read from ``inbox_dir`` if it is set, and from ``data_dir`` otherwise.
    """

    spark: SparkSession
    data_dir: str
    inbox_dir: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        reader = self.spark.read.schema(WAREHOUSE_TABLES[name])
        return reader.parquet(f"{self.data_dir}/{name}.parquet")

    def stream(self, name: str, *, any_order: bool = False) -> DataFrame:
        """Stream a table as files are added to it. The table must be a directory.

        Order-independent jobs can set ``any_order`` to split a backlog into bounded micro-batches.
        """
        reader = self.spark.readStream.schema(WAREHOUSE_TABLES[name])
        if any_order:
            reader = reader.option("maxBytesPerTrigger", STREAM_BATCH_BYTES)
        return reader.parquet(f"{self.inbox_dir or self.data_dir}/{name}.parquet")

    def sessions(self) -> DataFrame:
        """Return the union of normalized GA4 and Adobe sessions, without deduplicating."""
        ga4_df = normalize_ga4(self.table("ga4_sessions"))
        return ga4_df.unionByName(normalize_adobe(self.table("adobe_sessions")))

    def ingested_sessions(
        self, load_dates: Collection[date] | None = None
    ) -> DataFrame:
        """Return sessions for the configured accounts, optionally filtered by load date."""
        sessions_df = self.sessions().filter(
            col("folder_account").isin(self.accounts())
        )
        if load_dates is None:
            return sessions_df
        return sessions_df.filter(col("load_date").isin(list(load_dates)))

    def load_dates(self) -> list[date]:
        """Return the distinct load dates across all accounts and feeds, in ascending order."""
        return distinct_dates(self.sessions(), "load_date")

    def leads(self) -> DataFrame:
        """Return the current CRM snapshot's valid leads, deduplicated by ``crm_id``, then user."""
        return deduplicate_leads_by_user(get_accepted_leads(self.table("crm_leads")))

    def campaigns(self) -> DataFrame:
        """Return the campaign taxonomy, with a broadcast hint if it is small enough."""
        return broadcast_if_small(self.table("campaigns"))

    def accounts(self) -> list[str]:
        """Return the distinct accounts configured for ingestion."""
        account_rows = collect_config(self.table("ingest_accounts"), "the account list")
        return sorted({row.folder_account for row in account_rows})

    def rules(self) -> LeadRules:
        """Return the latest version of the classification rules."""
        documents = self._rule_documents()
        latest_version = documents[-1]["rules_version"]
        return LeadRules.from_only(
            [doc for doc in documents if doc["rules_version"] == latest_version]
        )

    def rule_versions(self) -> list[RuleVersion]:
        """Return every version of the classification rules, oldest first."""
        return [
            RuleVersion(
                doc["rules_version"], doc["valid_from"], LeadRules.from_document(doc)
            )
            for doc in self._rule_documents()
        ]

    def _rule_documents(self) -> list[dict]:
        rows = collect_config(self.table("lead_rules"), "the rules table")
        if not rows:
            raise ConfigError("the rules table is empty")
        return sorted(
            (row.asDict() for row in rows), key=lambda doc: doc["rules_version"]
        )
