"""Report jobs over a folder of export tables: scans, sessions, segments and the report.

Each function takes a SparkSession and a folder holding the Parquet tables
(``web_events.parquet``, ``export_log.parquet``, ``month_requests.parquet``,
``month_index.parquet``, ``report_archive.parquet``) plus the job's own
parameters, and returns a lazy DataFrame (jobs that publish files return what
they wrote, read back). Defaults describe the January 2027 report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstvisit.functions.urls import is_excluded_landing, landing_path
from firstvisit.jobs.sql_text import DISPLAY_RANK_CASE, EXCLUDED, JANUARY, RULE_CASE, report_sql, sessions_cte
from firstvisit.operators import classify, flatten, report, segments
from firstvisit.plans import pipeline
from firstvisit.sources.events import read_events, scan_events
from firstvisit.spec import DEFAULT_SPEC, MANUAL_ATTRIBUTION_SPEC, ReportSpec

START, END = "20270101", "20270131"


def table(data_dir: str, name: str) -> str:
    """Path of one export table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _events(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    return scan_events(spark, table(data_dir, "web_events"), start, end)


# --- scans and per-event views -------------------------------------------------


def scan_shards(spark: SparkSession, data_dir: str, start: str = START, end: str = END) -> DataFrame:
    """Every event row filed in a shard of [start, end], unchanged, repeats kept."""
    return _events(spark, data_dir, start, end)


def flat_events(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Scanned events flattened to scalar session, page and traffic columns."""
    return flatten.flatten_events(_events(spark, data_dir, start, end), spec)


def identified_events(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                      spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Flattened events with a user and an integer session id: the events that form sessions."""
    return flatten.identified_events(flat_events(spark, data_dir, start, end, spec))


def build_sessions(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                   spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (user, session id) with date, number, last-click traffic and landing URL."""
    return pipeline.sessions_of(_events(spark, data_dir, start, end), spec)


def segment_sessions(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                     spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """First-visit sessions that do not land on login or account pages."""
    sessions = pipeline.sessions_of(_events(spark, data_dir, start, end), spec)
    return segments.segment_sessions(sessions, spec).select(
        "user_pseudo_id", "ga_session_id", "session_date", "landing_path"
    )


def landing_paths(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Every distinct page URL of the whole export with its path plus query and exclusion flag."""
    urls = flatten.flatten_events(read_events(spark, table(data_dir, "web_events")), spec)
    distinct = urls.select("page_location").where(F.col("page_location").isNotNull()).distinct()
    return distinct.select(
        "page_location",
        landing_path("page_location").alias("landing_path"),
    ).withColumn("excluded", is_excluded_landing("landing_path", spec))


def classified_sessions(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                        spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Kept first-visit sessions with source/medium and channel; viral sessions dropped."""
    return pipeline.classified_of(_events(spark, data_dir, start, end), spec).select(
        "user_pseudo_id", "ga_session_id", "session_date", "source_medium", "channel"
    )


def traffic_channels(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Channel of every distinct traffic tuple in the export, to review the rules against real values."""
    events = read_events(spark, table(data_dir, "web_events"))
    campaign = F.col(f"session_traffic_source_last_click.{spec.traffic_field}")
    tuples = (
        events.where(campaign.isNotNull())
        .select(
            campaign["source"].alias("source"),
            campaign["medium"].alias("medium"),
            campaign["primary_channel_group"].alias("upstream_channel"),
        )
        .distinct()
    )
    return classify.assign_channels(classify.default_traffic(tuples, spec), spec).select(
        "source", "medium", "upstream_channel", "default_source", "default_medium", "rule_channel", "channel"
    )


def daily_first_visit_users(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                            spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct users with a session numbered 1 per session date, before landing and channel rules."""
    sessions = segments.first_visit_sessions(pipeline.sessions_of(_events(spark, data_dir, start, end), spec))
    return sessions.groupBy("session_date").agg(F.count_distinct("user_pseudo_id").cast("long").alias("users"))


# --- the report and its shapes ---------------------------------------------------


def first_visit_report(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                       spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Exact distinct first-visit users for a shard range at the five report levels."""
    return pipeline.first_visit_report(_events(spark, data_dir, start, end), spec)


def manual_attribution_report(spark: SparkSession, data_dir: str, start: str = START, end: str = END) -> DataFrame:
    """The superseded report: traffic from manual campaign tags, channel always from the rules."""
    return first_visit_report(spark, data_dir, start, end, MANUAL_ATTRIBUTION_SPEC)


def report_level(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                 level: str = "date_channel", spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """One level of the report with only that level's columns."""
    return report.report_level(first_visit_report(spark, data_dir, start, end, spec), level)


def ordered_channel_totals(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                           spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Channel totals with display rank and position."""
    return report.ordered_channel_totals(first_visit_report(spark, data_dir, start, end, spec), spec)


def order_report(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                 spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The report with its published row order as ``position``."""
    return report.order_report(first_visit_report(spark, data_dir, start, end, spec))


# --- independent DuckDB statements of what these jobs return ------------------------
# Plain SQL over the export tables registered as views under their own names,
# written from the report's rules rather than from the Spark code; they fix the
# January 2027 defaults and serve as test oracles.


# Five-level first-visit report for January 2027.
FIRST_VISIT_REPORT_SQL = report_sql(JANUARY)

# The same report with traffic from the manual campaign tags and no upstream label.
MANUAL_ATTRIBUTION_REPORT_SQL = report_sql(JANUARY, "manual_campaign", upstream=False)

# Sessions of January 2027 with their traffic and landing URL.
BUILD_SESSIONS_SQL = f"""WITH {sessions_cte(JANUARY)}
SELECT user_pseudo_id, ga_session_id, session_date, session_number,
  t.s AS source, t.m AS medium, t.c AS upstream_channel, landing_url
FROM sessions"""

# Kept, classified first-visit sessions of January 2027, viral dropped.
CLASSIFIED_SESSIONS_SQL = f"""WITH {sessions_cte(JANUARY)}
SELECT user_pseudo_id, ga_session_id, session_date, source_medium, channel
FROM classified WHERE channel <> '바이럴'"""

# Distinct users with a first session per day of January 2027, before landing and channel rules.
DAILY_FIRST_VISIT_USERS_SQL = f"""WITH {sessions_cte(JANUARY)}
SELECT session_date, count(DISTINCT user_pseudo_id)::BIGINT AS users
FROM sessions WHERE session_number = 1 GROUP BY session_date"""

# Every distinct page URL with its path plus query and exclusion flag.
LANDING_PATHS_SQL = f"""WITH urls AS (
  SELECT DISTINCT (list_filter(event_params, lambda p: p.key = 'page_location'))[1].value.string_value AS page_location
  FROM web_events
), paths AS (
  SELECT page_location, coalesce(regexp_extract(page_location, '^https?://[^/#?]+([^#]*)', 1), '') AS landing_path
  FROM urls WHERE page_location IS NOT NULL
)
SELECT page_location, landing_path, {EXCLUDED} AS excluded FROM paths"""

# Channel of every distinct cross-channel traffic tuple in the export.
TRAFFIC_CHANNELS_SQL = f"""WITH tuples AS (
  SELECT DISTINCT
    session_traffic_source_last_click.cross_channel_campaign.source AS source,
    session_traffic_source_last_click.cross_channel_campaign.medium AS medium,
    session_traffic_source_last_click.cross_channel_campaign.primary_channel_group AS upstream_channel
  FROM web_events WHERE session_traffic_source_last_click.cross_channel_campaign IS NOT NULL
), d AS (
  SELECT *, coalesce(source, '(direct)') AS src, coalesce(medium, '(none)') AS med FROM tuples
), r AS (SELECT *, {RULE_CASE} AS rule_channel FROM d)
SELECT source, medium, upstream_channel, src AS default_source, med AS default_medium, rule_channel,
  coalesce(upstream_channel, rule_channel) AS channel
FROM r"""

# January channel totals with display rank and their position by rank, then label.
ORDERED_CHANNEL_TOTALS_SQL = f"""WITH r AS ({FIRST_VISIT_REPORT_SQL}),
c AS (SELECT channel, users, ({DISPLAY_RANK_CASE})::INTEGER AS rank FROM r WHERE level = 'channel')
SELECT channel, users, rank, row_number() OVER (ORDER BY rank, channel)::INTEGER AS position FROM c"""

# The January report with its published position: level, date, channel, source/medium, NULL first.
ORDER_REPORT_SQL = f"""WITH r AS ({FIRST_VISIT_REPORT_SQL})
SELECT row_number() OVER (ORDER BY level, session_date NULLS FIRST, channel NULLS FIRST,
  source_medium NULLS FIRST)::INTEGER AS position, level, session_date, channel, source_medium, users
FROM r"""

# The January report's date-by-channel level with its own columns.
REPORT_LEVEL_SQL = f"""WITH r AS ({FIRST_VISIT_REPORT_SQL})
SELECT session_date AS date, channel, source_medium, users FROM r WHERE level = 'date_channel'"""
