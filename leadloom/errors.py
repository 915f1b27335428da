"""Exceptions raised for invalid job input or configuration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date


class LeadloomError(Exception):
    """Base class for errors that a job operator can fix."""


class ConfigError(LeadloomError):
    """A setting, an account list or a rules document is missing or invalid."""


class InvalidInputError(LeadloomError):
    """An input delivery is invalid and cannot be processed."""


class MissingDeliveryError(InvalidInputError):
    """Runs aborted before writing because deliveries are missing. ``absent`` lists them by date."""

    def __init__(self, absent: Mapping[date, Sequence[str]]) -> None:
        details = "; ".join(
            f"{day}: {', '.join(names)}" for day, names in sorted(absent.items())
        )
        super().__init__(f"stopped for absent deliveries on {details}")
        self.absent = absent
