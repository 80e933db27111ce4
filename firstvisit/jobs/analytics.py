"""Audit, analysis and estimate jobs over the export tables.

Each function takes a SparkSession and a folder holding the export tables,
plus its own parameters, and returns a lazy DataFrame. Ranges default to the
January 2027 report; jobs over "the whole export" read every shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstvisit.functions.calendar import check_month, shard_month
from firstvisit.functions.urls import is_excluded_landing
from firstvisit.jobs.report import END, START, table
from firstvisit.jobs.sql_text import EXCLUDED, JANUARY, RULE_CASE, report_sql, sessions_cte
from firstvisit.operators import analytics, approx, audits, classify, flatten, segments
from firstvisit.plans import pipeline
from firstvisit.sources.events import read_events, read_export_log, scan_events
from firstvisit.spec import DEFAULT_SPEC, ReportSpec


def _all_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table(data_dir, "web_events"))


def _range(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    return scan_events(spark, table(data_dir, "web_events"), start, end)


def _previous(month: str) -> str:
    year, mon = int(month[:4]), int(month[5:7])
    return f"{year - 1:04d}-12" if mon == 1 else f"{year:04d}-{mon - 1:02d}"


# --- raw export checks -----------------------------------------------------------


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: rows, rows without user or session id, malformed bags and repeated rows."""
    return audits.event_quality(_all_events(spark, data_dir))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows exported more than once, with their number of copies."""
    return audits.duplicate_rows(_all_events(spark, data_dir))


def late_filed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows filed in another shard than their event day, by (shard, event_date), with days late."""
    return audits.late_filed(_all_events(spark, data_dir))


def shard_arrival_lag(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Every day of the export span: first and last arrival, exports, lag hours and lateness."""
    return audits.arrival_lag(read_export_log(spark, table(data_dir, "export_log")), spec.time_zone)


def top_event_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k users with most raw rows, with their distinct session ids."""
    return audits.top_users_by_rows(_all_events(spark, data_dir), k)


def month_edge_sessions(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Sessions of the whole export whose events are filed in shards of two or more months."""
    identified = flatten.identified_events(flatten.flatten_events(_all_events(spark, data_dir), spec))
    return audits.month_spanning_sessions(identified)


# --- channel rules and segment upkeep -------------------------------------------------


def unassigned_traffic_pairs(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                             spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Kept first-visit source/medium pairs that no rule and no upstream label assigns."""
    sessions = pipeline.sessions_of(_range(spark, data_dir, start, end), spec)
    return analytics.unassigned_pairs(segments.segment_sessions(sessions, spec), spec)


def rule_label_agreement(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                         spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Upstream labels against the rule channels of the same sessions."""
    return analytics.label_agreement(pipeline.sessions_of(_range(spark, data_dir, start, end), spec), spec)


def excluded_landing_audit(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                           spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Excluded landing paths with the first-visit sessions and users they remove."""
    sessions = pipeline.sessions_of(_range(spark, data_dir, start, end), spec)
    first = segments.with_landing_path(segments.first_visit_sessions(sessions)).withColumn(
        "excluded", is_excluded_landing("landing_path", spec)
    )
    kept = first.where(~F.col("excluded"))
    return analytics.excluded_landings(first, kept)


# --- sessions over time --------------------------------------------------------------


def midnight_crossing_sessions(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                               spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Sessions per session date and how many carry two or more event dates."""
    sessions = pipeline.sessions_of(
        _range(spark, data_dir, start, end), spec, extra_aggs={"last_event_date": F.max("event_date")}
    )
    return analytics.midnight_crossings(sessions)


def new_vs_returning_daily(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                           spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct new, returning and all users per session date, before segment and channel rules."""
    return analytics.new_vs_returning(pipeline.sessions_of(_range(spark, data_dir, start, end), spec))


def first_visit_retention(spark: SparkSession, data_dir: str, start: str = "20261201", end: str = "20261231",
                          spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """New users per day of [start, end] and how many returned within seven days, over all shards."""
    return analytics.retention(pipeline.sessions_of(_all_events(spark, data_dir), spec), start, end)


# --- first-visit report analyses -------------------------------------------------------


def _classified(spark: SparkSession, data_dir: str, start: str, end: str, spec: ReportSpec) -> DataFrame:
    return pipeline.classified_of(_range(spark, data_dir, start, end), spec)


def landing_page_report(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                        spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """First-visit sessions and users per landing path after the segment and viral filter."""
    return analytics.landing_page_users(_classified(spark, data_dir, start, end, spec))


def top_sources_per_channel(spark: SparkSession, data_dir: str, start: str = START, end: str = END, k: int = 3,
                            spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Each channel's k source/medium pairs with most first-visit users over the range."""
    return analytics.top_sources(_classified(spark, data_dir, start, end, spec), k)


def rolling_7day_first_visit_users(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                                   spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct first-visit users per day and over the trailing seven days, every day of the range."""
    classified = _classified(spark, data_dir, start, end, spec)
    return analytics.rolling_users(classified, analytics.calendar_days(spark, start, end))


def session_length_by_channel(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                              spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Sessions, mean distinct hits and mean and longest duration of first-visit sessions per channel."""
    classified = _lengths(spark, data_dir, start, end, spec)
    return analytics.session_lengths(classified)


def _lengths(spark: SparkSession, data_dir: str, start: str, end: str, spec: ReportSpec) -> DataFrame:
    """Classified sessions with ``hits`` (distinct raw rows) and ``duration_s``.

    Repeated raw rows are removed before sessionizing; the session's other
    aggregates are min/max and do not change by it.
    """
    events = _range(spark, data_dir, start, end).dropDuplicates()
    aggs = {
        "hits": F.count(F.lit(1)),
        "first_ts": F.min("event_timestamp"),
        "last_ts": F.max("event_timestamp"),
    }
    sessions = pipeline.sessions_of(events, spec, extra_aggs=aggs)
    classified = classify.classify_sessions(segments.segment_sessions(sessions, spec), spec)
    return classified.withColumn("duration_s", (F.col("last_ts") - F.col("first_ts")) / F.lit(1e6))


def _reports_of_all_months(spark: SparkSession, data_dir: str, spec: ReportSpec) -> DataFrame:
    events = _all_events(spark, data_dir)
    months = events.select(shard_month("shard").alias("month")).distinct()
    return pipeline.monthly_reports(events, months, spec)


def all_months_report(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The five-level report of every month with shards, each month as its own monthly run."""
    return _reports_of_all_months(spark, data_dir, spec)


def channel_share_by_month(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Each month's channel users with the month total and share."""
    return analytics.channel_shares(_reports_of_all_months(spark, data_dir, spec))


def month_over_month_channels(spark: SparkSession, data_dir: str, month: str = "2027-01",
                              spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Channel users of a month against the month before, each month run alone."""
    month = check_month(month)
    previous = _previous(month)
    events = _all_events(spark, data_dir).where(pipeline.month_filter([previous, month]))
    months = spark.createDataFrame([(previous,), (month,)], "month string")
    return analytics.channel_changes(pipeline.monthly_reports(events, months, spec), month, previous)


# --- estimates -------------------------------------------------------------------------


def approx_first_visit_report(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                              spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The report's rows with HyperLogLog estimates of distinct users."""
    classified = _classified(spark, data_dir, start, end, spec).select(
        "user_pseudo_id", "session_date", "channel", "source_medium"
    )
    return approx.estimated_levels(classified)


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users with any hit and exact rows per event date, whole export."""
    return approx.estimated_daily_users(_all_events(spark, data_dir))


def approx_session_duration_quantiles(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                                      spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Sketch median and 90th percentile of first-visit session duration per channel."""
    return approx.duration_quantiles(_lengths(spark, data_dir, start, end, spec))


def approx_top_landing_pages(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Heaviest page paths by page views over the whole export, from a frequent-items sketch."""
    return approx.heavy_landing_paths(flatten.flatten_events(_all_events(spark, data_dir), spec), spec=spec)



# --- DuckDB statements of what some jobs return, over the tables as views ----------------------

# Rows equal in every column, nested values and NULLs included, occurring twice or more.
DUPLICATE_EVENTS_SQL = """SELECT user_pseudo_id, event_timestamp, event_name, shard, count(*)::BIGINT AS copies
FROM web_events
GROUP BY user_pseudo_id, event_date, event_timestamp, event_name, event_params, session_traffic_source_last_click, shard
HAVING count(*) >= 2"""

# Rows filed in a shard other than their event day, per (shard, event_date), with days from day to shard.
LATE_FILED_EVENTS_SQL = """SELECT shard, event_date, count(*)::BIGINT AS rows,
  date_diff('day', strptime(event_date, '%Y%m%d'), strptime(shard, '%Y%m%d'))::INTEGER AS days_late
FROM web_events WHERE shard <> event_date GROUP BY shard, event_date"""

# The ten users with most raw rows and their distinct integer session ids.
TOP_EVENT_USERS_SQL = """WITH u AS (
  SELECT user_pseudo_id, count(*) AS rows,
    count(DISTINCT (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value) AS sessions
  FROM web_events WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id
), r AS (
  SELECT row_number() OVER (ORDER BY rows DESC, user_pseudo_id ASC)::INTEGER AS rank, user_pseudo_id,
    rows::BIGINT AS rows, sessions::BIGINT AS sessions FROM u
)
SELECT * FROM r WHERE rank <= 10"""

# Per shard: all rows, malformed-row counts and rows beyond the first copy of each distinct row.
EVENT_QUALITY_AUDIT_SQL = """WITH f AS (
  SELECT shard,
    user_pseudo_id IS NULL AS null_user,
    coalesce(user_pseudo_id = '', false) AS empty_user,
    event_params IS NULL AS null_bag,
    coalesce(len(event_params) = 0, false) AS empty_bag,
    NOT coalesce(len(list_filter(event_params, lambda p: p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL)) > 0, false)
      AS no_session_id,
    coalesce(len(list_filter(event_params, lambda p: p.key = 'ga_session_id' AND p.value.int_value IS NULL
      AND p.value.string_value IS NOT NULL)) > 0, false) AS session_id_as_text,
    NOT coalesce(len(list_filter(event_params, lambda p: p.key = 'ga_session_number' AND p.value.int_value IS NOT NULL)) > 0, false)
      AS no_session_number,
    coalesce(len(list_transform(event_params, lambda p: p.key))
      > len(list_distinct(list_transform(event_params, lambda p: p.key))), false) AS repeated_key
  FROM web_events
), d AS (
  SELECT shard, count(*) AS distinct_rows FROM (
    SELECT DISTINCT user_pseudo_id, event_date, event_timestamp, event_name, event_params,
      session_traffic_source_last_click, shard FROM web_events
  ) GROUP BY shard
)
SELECT f.shard, count(*)::BIGINT AS rows,
  count_if(null_user)::BIGINT AS null_user, count_if(empty_user)::BIGINT AS empty_user,
  count_if(null_bag)::BIGINT AS null_bag, count_if(empty_bag)::BIGINT AS empty_bag,
  count_if(no_session_id)::BIGINT AS no_session_id, count_if(session_id_as_text)::BIGINT AS session_id_as_text,
  count_if(no_session_number)::BIGINT AS no_session_number, count_if(repeated_key)::BIGINT AS repeated_key,
  (count(*) - any_value(d.distinct_rows))::BIGINT AS repeated_rows
FROM f JOIN d USING (shard) GROUP BY f.shard"""

# January sessions per session date, and those whose events carry two or more event dates.
MIDNIGHT_CROSSING_SESSIONS_SQL = f"""WITH {sessions_cte(JANUARY)},
spans AS (
  SELECT user_pseudo_id, ga_session_id, min(event_date) AS session_date, count(DISTINCT event_date) AS days
  FROM ident GROUP BY user_pseudo_id, ga_session_id
)
SELECT session_date, count(*)::BIGINT AS sessions, count_if(days >= 2)::BIGINT AS crossing
FROM spans GROUP BY session_date"""

# January distinct users per session date: with a first session, with a later one, with any.
NEW_VS_RETURNING_DAILY_SQL = f"""WITH {sessions_cte(JANUARY)}
SELECT session_date,
  count(DISTINCT user_pseudo_id) FILTER (WHERE session_number = 1)::BIGINT AS new_users,
  count(DISTINCT user_pseudo_id) FILTER (WHERE session_number > 1)::BIGINT AS returning_users,
  count(DISTINCT user_pseudo_id)::BIGINT AS all_users
FROM sessions GROUP BY session_date"""

# Kept January first-visit sessions and distinct users per landing path, viral channel removed.
LANDING_PAGE_REPORT_SQL = f"""WITH {sessions_cte(JANUARY)}
SELECT landing_path, count(*)::BIGINT AS sessions, count(DISTINCT user_pseudo_id)::BIGINT AS users
FROM classified WHERE channel <> '바이럴' GROUP BY landing_path"""

# Kept January first-visit users of each January day and of the seven days ending on it.
ROLLING_7DAY_FIRST_VISIT_USERS_SQL = f"""WITH {sessions_cte(JANUARY)},
c AS (SELECT * FROM classified WHERE channel <> '바이럴' AND session_date BETWEEN '20270101' AND '20270131'),
days AS (
  SELECT strftime(d, '%Y%m%d') AS session_date, strftime(d - INTERVAL 6 DAY, '%Y%m%d') AS week_start
  FROM range(TIMESTAMP '2027-01-01', TIMESTAMP '2027-02-01', INTERVAL 1 DAY) t(d)
)
SELECT days.session_date,
  (SELECT count(DISTINCT user_pseudo_id) FROM c WHERE c.session_date = days.session_date)::BIGINT AS users_1d,
  (SELECT count(DISTINCT user_pseudo_id) FROM c
   WHERE c.session_date BETWEEN days.week_start AND days.session_date)::BIGINT AS users_7d
FROM days"""

# December 2026 new users per day and those with a later-numbered session in the next seven days.
FIRST_VISIT_RETENTION_SQL = f"""WITH {sessions_cte("true")},
n AS (
  SELECT DISTINCT session_date, user_pseudo_id FROM sessions
  WHERE session_number = 1 AND session_date BETWEEN '20261201' AND '20261231'
),
r AS (SELECT DISTINCT session_date, user_pseudo_id FROM sessions WHERE session_number > 1),
back AS (
  SELECT DISTINCT n.session_date, n.user_pseudo_id FROM n JOIN r ON r.user_pseudo_id = n.user_pseudo_id
    AND r.session_date > n.session_date
    AND r.session_date <= strftime(strptime(n.session_date, '%Y%m%d') + INTERVAL 7 DAY, '%Y%m%d')
)
SELECT n.session_date, count(*)::BIGINT AS new_users, count(back.user_pseudo_id)::BIGINT AS returned_7d,
  (count(back.user_pseudo_id) / count(*))::DOUBLE AS rate
FROM n LEFT JOIN back USING (session_date, user_pseudo_id) GROUP BY n.session_date"""

# Each channel's three source/medium pairs with most kept January first-visit users.
TOP_SOURCES_PER_CHANNEL_SQL = f"""WITH {sessions_cte(JANUARY)},
p AS (
  SELECT channel, source_medium, count(DISTINCT user_pseudo_id) AS users
  FROM classified WHERE channel <> '바이럴' GROUP BY channel, source_medium
),
r AS (
  SELECT channel, row_number() OVER (PARTITION BY channel ORDER BY users DESC, source_medium ASC)::INTEGER AS rank,
    source_medium, users::BIGINT AS users FROM p
)
SELECT * FROM r WHERE rank <= 3"""

# Kept January first-visit sessions per channel: distinct rows per session and session duration.
SESSION_LENGTH_BY_CHANNEL_SQL = f"""WITH {sessions_cte(JANUARY)},
h AS (
  SELECT user_pseudo_id,
    (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS sid,
    count(*) AS hits, min(event_timestamp) AS lo, max(event_timestamp) AS hi
  FROM (SELECT DISTINCT * FROM web_events WHERE {JANUARY}) GROUP BY ALL
)
SELECT channel, count(*)::BIGINT AS sessions, avg(hits)::DOUBLE AS mean_hits,
  avg((hi - lo) / 1e6)::DOUBLE AS mean_duration_s, max((hi - lo) / 1e6)::DOUBLE AS max_duration_s
FROM classified c JOIN h ON h.user_pseudo_id = c.user_pseudo_id AND h.sid = c.ga_session_id
WHERE channel <> '바이럴' GROUP BY channel"""

# Sessions of the whole export whose events are filed in shards of two or more months.
MONTH_EDGE_SESSIONS_SQL = f"""WITH {sessions_cte("true")}
SELECT user_pseudo_id, ga_session_id, min(shard) AS first_shard, max(shard) AS last_shard,
  count(*)::BIGINT AS events, count(DISTINCT substr(shard, 1, 6))::BIGINT AS months
FROM ident GROUP BY user_pseudo_id, ga_session_id HAVING count(DISTINCT substr(shard, 1, 6)) >= 2"""

# Kept January first-visit traffic pairs with no upstream label that no rule assigns.
UNASSIGNED_TRAFFIC_PAIRS_SQL = f"""WITH {sessions_cte(JANUARY)}
SELECT src || ' / ' || med AS source_medium, count(*)::BIGINT AS sessions,
  count(DISTINCT user_pseudo_id)::BIGINT AS users
FROM defaulted WHERE up IS NULL AND ({RULE_CASE}) = 'Unassigned' GROUP BY src || ' / ' || med"""

# January first-visit sessions removed by their landing path, with the users still kept by another session.
EXCLUDED_LANDING_AUDIT_SQL = f"""WITH {sessions_cte(JANUARY)},
ex AS (SELECT * FROM seg WHERE {EXCLUDED})
SELECT landing_path, count(*)::BIGINT AS sessions, count(DISTINCT user_pseudo_id)::BIGINT AS users,
  count(DISTINCT user_pseudo_id) FILTER (WHERE user_pseudo_id IN (SELECT user_pseudo_id FROM kept))::BIGINT
    AS users_kept_elsewhere
FROM ex GROUP BY landing_path"""

# The five-level report of every month with shards, sessions split at month edges, a total row per month.
ALL_MONTHS_REPORT_SQL = report_sql("true", by_month=True)

# Each month's channel users with the month total and the share of it.
CHANNEL_SHARE_BY_MONTH_SQL = f"""WITH a AS ({ALL_MONTHS_REPORT_SQL})
SELECT c.month, c.channel, c.users, t.users AS total_users,
  CASE WHEN t.users = 0 THEN NULL ELSE c.users / t.users END::DOUBLE AS share
FROM a c JOIN a t ON t.month = c.month AND t.level = 'total'
WHERE c.level = 'channel'"""
