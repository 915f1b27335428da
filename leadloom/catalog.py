"""Registry of the named queries and streaming jobs that run on a warehouse folder.

Each of ``QUERIES`` takes ``(spark, data_dir)`` and returns a DataFrame. Each of ``STREAMS`` takes
``(warehouse, folder)`` and returns a streaming job.
"""

from __future__ import annotations

from leadloom.plans.attribution import journeys, multi_touch, single_touch
from leadloom.plans.audiences import engagement, overlap, sketches
from leadloom.plans.campaigns import dashboard, lift, performance, traffic
from leadloom.plans.daily import warehouse_runs
from leadloom.plans.funnel import classes, movement
from leadloom.plans.ingest import crm, sessions
from leadloom.plans.models import lookalikes, product_interest, propensity, segments
from leadloom.plans.quality import (
    campaign_names,
    crm_rows,
    deliveries,
    identity,
    lead_audit,
    matching,
)
from leadloom.plans.upserts import (
    ad_spend,
    corrections,
    erasure,
    first_touch,
    lead_archive,
    status_periods,
)
from leadloom.streaming import warehouse_jobs

_QUERIES = (
    journeys.conversion_paths,
    journeys.markov_channel_attribution,
    multi_touch.multi_touch_attribution,
    single_touch.first_touch_attribution,
    single_touch.last_touch_attribution,
    single_touch.daily_attribution_gap,
    engagement.sessions_dedup_by_user,
    engagement.lead_engagement_profile,
    engagement.retargeting_audience,
    engagement.visitor_retention_cohorts,
    overlap.campaign_audience_overlap,
    sketches.approx_campaign_reach,
    sketches.approx_rolling_active_users,
    sketches.approx_engagement_quantiles,
    sketches.approx_heavy_user_ids,
    dashboard.gold_dashboard_table,
    lift.campaign_conversion_lift,
    performance.campaign_funnel,
    performance.campaign_cost_per_lead,
    performance.campaign_daily_performance,
    performance.spend_response_model,
    traffic.traffic_rollup,
    traffic.top_campaigns_per_account,
    warehouse_runs.daily_run_counters,
    warehouse_runs.daily_dead_letters,
    warehouse_runs.leads_backfill,
    warehouse_runs.reload_delivery_guard,
    warehouse_runs.enriched_leads_report,
    warehouse_runs.dead_letter_report,
    classes.lead_classification,
    classes.lead_score_distribution,
    classes.rule_change_impact,
    classes.weekly_funnel_as_of_rules,
    classes.score_threshold_backtest,
    movement.crm_snapshot_diff,
    movement.lead_status_transitions,
    movement.cohort_conversion_curves,
    movement.status_conversion_outlook,
    crm.crm_csv_ingest,
    sessions.ga4_lines_preflight,
    lookalikes.lookalike_visitors,
    product_interest.product_interest_prediction,
    propensity.conversion_propensity,
    segments.visitor_segments,
    campaign_names.campaign_taxonomy_audit,
    campaign_names.campaign_name_repair,
    crm_rows.crm_row_outcomes,
    crm_rows.duplicate_lead_conflicts,
    crm_rows.dead_letter_backlog,
    crm_rows.dead_letter_review_sample,
    deliveries.feed_quality_daily,
    deliveries.feed_arrival_delays,
    deliveries.missing_deliveries,
    deliveries.feed_volume_anomalies,
    identity.identity_clusters,
    lead_audit.silver_lead_audit,
    matching.match_rate_alert,
    matching.unmatched_leads,
    matching.source_user_overlap,
    ad_spend.ad_spend_upsert,
    corrections.crm_corrections_merge,
    corrections.dead_letter_replay,
    erasure.deleted_user_erasure,
    first_touch.first_touch_daily_merge,
    lead_archive.crm_history_import,
    status_periods.lead_status_history,
)

_STREAMS = (
    warehouse_jobs.campaign_traffic,
    warehouse_jobs.lead_class_changes,
    warehouse_jobs.lead_first_touch,
    warehouse_jobs.match_rate,
    warehouse_jobs.session_dedup,
    warehouse_jobs.visit_episodes,
)

QUERIES = {query.__name__: query for query in _QUERIES}
STREAMS = {job_factory.__name__: job_factory for job_factory in _STREAMS}
