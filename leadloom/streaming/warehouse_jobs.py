"""Factories for streaming jobs that consume new files in a warehouse's tables.

Leads, rules and accounts are read once, when the job is created.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leadloom.operators.crm import get_accepted_leads
from leadloom.operators.sessions import normalize_adobe, normalize_ga4
from leadloom.schemas import USER_ID_COLUMN
from leadloom.sources.warehouse import Warehouse
from leadloom.streaming.leads import LeadClassChanges, LeadFirstTouch, MatchRate
from leadloom.streaming.traffic import CampaignTraffic, SessionDedup, VisitEpisodes
from leadloom.workspace import materialize


def campaign_traffic(warehouse: Warehouse, folder: str) -> CampaignTraffic:
    """Maintain daily GA4 totals per campaign, quarantining rows that arrive too late."""
    return CampaignTraffic(_stream_ga4_sessions(warehouse), folder)


def session_dedup(warehouse: Warehouse, folder: str) -> SessionDedup:
    """Deduplicate GA4 records, keeping the first, so redelivered rows do not inflate traffic."""
    return SessionDedup(warehouse.stream("ga4_sessions"), folder)


def visit_episodes(warehouse: Warehouse, folder: str) -> VisitEpisodes:
    """Sessionize each user's GA4 visits into episodes of activity."""
    return VisitEpisodes(_stream_ga4_sessions(warehouse), folder)


def lead_first_touch(warehouse: Warehouse, folder: str) -> LeadFirstTouch:
    """Maintain each lead's first-touch campaign from the GA4 and Adobe feeds."""
    leads_df = materialize(warehouse.leads().select(USER_ID_COLUMN, "crm_id"))
    return LeadFirstTouch(_stream_all_sessions(warehouse), leads_df, folder)


def match_rate(warehouse: Warehouse, folder: str) -> MatchRate:
    """Track the lead match rate in the configured accounts' feeds and alert while it is low."""
    sessions_df = _stream_all_sessions(warehouse).filter(
        col("folder_account").isin(warehouse.accounts())
    )
    return MatchRate(
        sessions_df, materialize(warehouse.leads().select(USER_ID_COLUMN)), folder
    )


def lead_class_changes(warehouse: Warehouse, folder: str) -> LeadClassChanges:
    """Record every CRM correction that changes a lead's class."""
    leads_df = get_accepted_leads(warehouse.table("crm_leads"), need_crm_id=True)
    initial_df = materialize(leads_df.select("crm_id", "status", "lead_score"))
    return LeadClassChanges(
        warehouse.stream("crm_corrections"), initial_df, warehouse.rules(), folder
    )


def _stream_ga4_sessions(warehouse: Warehouse) -> DataFrame:
    return normalize_ga4(warehouse.stream("ga4_sessions", any_order=True))


def _stream_all_sessions(warehouse: Warehouse) -> DataFrame:
    adobe_df = normalize_adobe(warehouse.stream("adobe_sessions", any_order=True))
    return _stream_ga4_sessions(warehouse).unionByName(adobe_df)
