"""Readers for a run's JSON configuration: the account list and the classification rules."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from leadloom import files
from leadloom.errors import ConfigError
from leadloom.rules import LeadRules


def read_rules(spark: SparkSession, path: str) -> LeadRules:
    """Read the classification rules from exactly one JSON document."""
    return LeadRules.from_document(_read_single_json_document(spark, path))


def read_accounts(spark: SparkSession, path: str) -> list[str]:
    """Read the distinct accounts to ingest from ``{"account_ids": [...]}``."""
    document = _read_single_json_document(spark, path)
    account_ids = document.get("account_ids") if isinstance(document, dict) else None
    if not isinstance(account_ids, list) or not all(
        type(item) in (str, int) for item in account_ids
    ):
        raise ConfigError(f"{path} needs a list of accounts under 'account_ids'")
    return sorted({str(account) for account in account_ids})


def _read_single_json_document(spark: SparkSession, path: str) -> Any:
    matches = files.glob(spark, path)
    if len(matches) != 1:
        raise ConfigError(
            f"expected exactly one document at {path}, found {len(matches)}"
        )
    try:
        return json.loads(files.read_text_file(spark, matches[0]))
    except ValueError as error:
        raise ConfigError(
            f"{path} is not exactly one JSON document: {error}"
        ) from error
