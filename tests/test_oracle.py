"""Report queries against their DuckDB statements over the sample tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from firstvisit.jobs import acquisition, analytics, publishing, report, users, views

from .helpers import as_rows

CASES = {
    "first_visit_report": (report.first_visit_report, report.FIRST_VISIT_REPORT_SQL),
    "manual_attribution_report": (report.manual_attribution_report, report.MANUAL_ATTRIBUTION_REPORT_SQL),
    "build_sessions": (report.build_sessions, report.BUILD_SESSIONS_SQL),
    "classified_sessions": (report.classified_sessions, report.CLASSIFIED_SESSIONS_SQL),
    "daily_first_visit_users": (report.daily_first_visit_users, report.DAILY_FIRST_VISIT_USERS_SQL),
    "landing_paths": (report.landing_paths, report.LANDING_PATHS_SQL),
    "traffic_channels": (report.traffic_channels, report.TRAFFIC_CHANNELS_SQL),
    "duplicate_events": (analytics.duplicate_events, analytics.DUPLICATE_EVENTS_SQL),
    "late_filed_events": (analytics.late_filed_events, analytics.LATE_FILED_EVENTS_SQL),
    "top_event_users": (analytics.top_event_users, analytics.TOP_EVENT_USERS_SQL),
    "event_quality_audit": (analytics.event_quality_audit, analytics.EVENT_QUALITY_AUDIT_SQL),
    "midnight_crossing_sessions": (analytics.midnight_crossing_sessions, analytics.MIDNIGHT_CROSSING_SESSIONS_SQL),
    "new_vs_returning_daily": (analytics.new_vs_returning_daily, analytics.NEW_VS_RETURNING_DAILY_SQL),
    "landing_page_report": (analytics.landing_page_report, analytics.LANDING_PAGE_REPORT_SQL),
    "ordered_channel_totals": (report.ordered_channel_totals, report.ORDERED_CHANNEL_TOTALS_SQL),
    "order_report": (report.order_report, report.ORDER_REPORT_SQL),
    "report_level": (report.report_level, report.REPORT_LEVEL_SQL),
    "channel_summary": (views.channel_summary, views.CHANNEL_SUMMARY_SQL),
    "read_month_report": (views.read_month_report, views.READ_MONTH_REPORT_SQL),
    "report_kpis": (views.report_kpis, views.REPORT_KPIS_SQL),
    "daily_channel_series": (views.daily_channel_series, views.DAILY_CHANNEL_SERIES_SQL),
    "page_detail": (views.page_detail, views.PAGE_DETAIL_SQL),
    "filter_detail": (views.filter_detail, views.FILTER_DETAIL_SQL),
    "archive_index_check": (views.archive_index_check, views.ARCHIVE_INDEX_CHECK_SQL),
    "shard_inventory": (publishing.shard_inventory, publishing.SHARD_INVENTORY_SQL),
    "month_completeness": (publishing.month_completeness, publishing.MONTH_COMPLETENESS_SQL),
    "report_periods": (publishing.report_periods, publishing.REPORT_PERIODS_SQL),
    "gate_as_of": (publishing.gate_as_of, publishing.GATE_AS_OF_SQL),
    "rolling_7day_first_visit_users": (analytics.rolling_7day_first_visit_users, analytics.ROLLING_7DAY_FIRST_VISIT_USERS_SQL),
    "first_visit_retention": (analytics.first_visit_retention, analytics.FIRST_VISIT_RETENTION_SQL),
    "top_sources_per_channel": (analytics.top_sources_per_channel, analytics.TOP_SOURCES_PER_CHANNEL_SQL),
    "session_length_by_channel": (analytics.session_length_by_channel, analytics.SESSION_LENGTH_BY_CHANNEL_SQL),
    "month_edge_sessions": (analytics.month_edge_sessions, analytics.MONTH_EDGE_SESSIONS_SQL),
    "unassigned_traffic_pairs": (analytics.unassigned_traffic_pairs, analytics.UNASSIGNED_TRAFFIC_PAIRS_SQL),
    "excluded_landing_audit": (analytics.excluded_landing_audit, analytics.EXCLUDED_LANDING_AUDIT_SQL),
    "all_months_report": (analytics.all_months_report, analytics.ALL_MONTHS_REPORT_SQL),
    "landing_page_conversion": (acquisition.landing_page_conversion, acquisition.LANDING_PAGE_CONVERSION_SQL),
    "acquisition_cohort_value": (acquisition.acquisition_cohort_value, acquisition.ACQUISITION_COHORT_VALUE_SQL),
    "channel_rule_coverage_by_month": (
        acquisition.channel_rule_coverage_by_month, acquisition.CHANNEL_RULE_COVERAGE_BY_MONTH_SQL),
    "channel_rule_preview": (acquisition.channel_rule_preview, acquisition.CHANNEL_RULE_PREVIEW_SQL),
    "acquisition_funnel": (users.acquisition_funnel, users.ACQUISITION_FUNNEL_SQL),
    "first_visit_page_flow": (users.first_visit_page_flow, users.FIRST_VISIT_PAGE_FLOW_SQL),
    "channel_anomalies": (users.channel_anomalies, users.CHANNEL_ANOMALIES_SQL),
    "reconcile_purchases": (users.reconcile_purchases, users.RECONCILE_PURCHASES_SQL),
    "build_user_profiles": (users.build_user_profiles, users.BUILD_USER_PROFILES_SQL),
    "month_preflight": (publishing.month_preflight, publishing.MONTH_PREFLIGHT_SQL),
    "channel_share_by_month": (analytics.channel_share_by_month, analytics.CHANNEL_SHARE_BY_MONTH_SQL),
}


def duck(folder: str):
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def compare(spark, folder, name):
    job, sql = CASES[name]
    got = job(spark, folder)
    cols = got.columns
    expected = duck(folder).execute(sql).df()
    assert sorted(expected.columns) == sorted(cols)
    want = as_rows(expected.to_dict("records"), cols)
    have = as_rows([r.asDict() for r in got.collect()], cols)
    assert have == want


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001, name):
    compare(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, odd, name):
    compare(spark, odd, name)
