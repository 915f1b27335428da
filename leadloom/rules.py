"""Lead classification rules, loaded from configuration at runtime."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from leadloom.errors import ConfigError

_STATUS_LIST_KEYS = ("converted_statuses", "qualified_statuses", "nurturing_statuses")
_THRESHOLD_KEY = "qualified_lead_score_threshold"


@dataclass(frozen=True)
class LeadRules:
    """The statuses for each funnel stage and the minimum score for a qualified lead."""

    converted_statuses: tuple[str, ...]
    qualified_statuses: tuple[str, ...]
    nurturing_statuses: tuple[str, ...]
    qualified_lead_score_threshold: int | float

    @classmethod
    def from_document(cls, document: Any) -> LeadRules:
        """Validate a parsed JSON document and build the rules from it."""
        if not isinstance(document, Mapping):
            raise ConfigError("a rules document must be one JSON object")
        threshold = document.get(_THRESHOLD_KEY)
        if isinstance(threshold, bool) or not isinstance(threshold, int | float):
            raise ConfigError(f"the rules need a number under {_THRESHOLD_KEY!r}")
        return cls(
            *(_parse_statuses(document, key) for key in _STATUS_LIST_KEYS), threshold
        )

    @classmethod
    def from_only(cls, documents: Sequence[Any]) -> LeadRules:
        """Build the rules from exactly one document; raise ``ConfigError`` for any other count."""
        if len(documents) != 1:
            raise ConfigError(
                f"expected exactly one rules document, found {len(documents)}"
            )
        return cls.from_document(documents[0])


@dataclass(frozen=True)
class RuleVersion:
    """A published version of the rules and its effective date."""

    version: int
    valid_from: date
    rules: LeadRules


def _parse_statuses(document: Mapping[str, Any], key: str) -> tuple[str, ...]:
    statuses = document.get(key)
    if not isinstance(statuses, list) or not all(
        isinstance(item, str | None) for item in statuses
    ):
        raise ConfigError(f"the rules need a list of statuses under {key!r}")
    return tuple(status for status in statuses if status is not None)
