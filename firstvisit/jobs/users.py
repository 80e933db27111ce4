"""Jobs on users: profiles, their way to a purchase and through the site, and events that may be shared.

Each function takes a SparkSession and a folder holding the export tables,
plus its own parameters, and returns a DataFrame; jobs that write return what
they wrote, read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstvisit.jobs.report import END, START, table
from firstvisit.jobs.sql_text import JANUARY, RULE_CASE, report_sql, sessions_cte
from firstvisit.operators import acquisition, anomalies, behavior, classify, segments
from firstvisit.operators.flatten import flatten_events, identified_events
from firstvisit.operators.sharing import shareable
from firstvisit.plans import pipeline
from firstvisit.schema import EVENT_SCHEMA
from firstvisit.sources.events import read_events, scan_events
from firstvisit.sources.snapshots import replace_snapshot
from firstvisit.sources.storage import fresh_folder, write_partitioned
from firstvisit.spec import DEFAULT_SPEC, ReportSpec

# Viewing the plans, joining, and buying: event names with the beginning of the path.
STEPS = (("page_view", "/plans"), ("page_view", "/join"), ("purchase", ""))


def acquisition_funnel(spark: SparkSession, data_dir: str, start: str = "20261201", end: str = "20261231", days: int = 30,
                       steps: tuple[tuple[str, str], ...] = STEPS, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """How many of the users acquired in a range get to each step within ``days``, by acquisition channel."""
    path = table(data_dir, "web_events")
    sessions = pipeline.sessions_of(scan_events(spark, path, start, end), spec, extra_aggs={"started": F.min("event_timestamp")})
    users = acquisition.acquired_users(classify.classify_sessions(segments.segment_sessions(sessions, spec), spec))
    return behavior.funnel(users, identified_events(flatten_events(read_events(spark, path), spec)), steps, days)


def first_visit_page_flow(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                          spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Where first-visit sessions go from each page, and on which pages they leave."""
    events = scan_events(spark, table(data_dir, "web_events"), start, end)
    return behavior.page_flow(pipeline.classified_of(events, spec), identified_events(flatten_events(events, spec)), spec.page_view_event)


def channel_anomalies(spark: SparkSession, data_dir: str, start: str = "20261128", end: str = "20270226", window: int = 28,
                      threshold: float = 5, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Days on which a channel's first-visit users are far from usual, as when tracking or tagging broke."""
    report = pipeline.first_visit_report(scan_events(spark, table(data_dir, "web_events"), start, end), spec)
    return anomalies.channel_anomalies(report, start, end, window, threshold)


def reconcile_purchases(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Recorded purchases against purchase hits per day, to show the revenue that attribution can't see."""
    hits = flatten_events(read_events(spark, table(data_dir, "web_events")), spec).where(F.col("event_name") == spec.conversion_event)
    return acquisition.reconciled_purchases(spark.read.parquet(table(data_dir, "purchase_values")), hits, spec.time_zone)


def build_user_profiles(spark: SparkSession, data_dir: str, out: str | None = None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Writes the table of all users at ``out``, in place of an earlier one, for analyses to join instead of reading events."""
    aggregates = {"started": F.min("event_timestamp"), "dates": F.array_sort(F.collect_set("event_date"))}
    sessions = pipeline.sessions_of(read_events(spark, table(data_dir, "web_events")), spec, extra_aggs=aggregates)
    classified = classify.assign_channels(classify.default_traffic(sessions, spec), spec)
    profiles = acquisition.user_profiles(classified, spark.read.parquet(table(data_dir, "purchase_values")))
    return replace_snapshot(profiles, out or fresh_folder(spark, "user-profiles"))


def share_events(spark: SparkSession, data_dir: str, start: str = START, end: str = END, key: str | None = None,
                 out: str | None = None) -> DataFrame:
    """Writes a copy of the events that can leave the company, by shard.

    Users get pseudonyms made with the secret ``key``; page addresses lose
    their query strings. Without a key, a random one is used and forgotten, so no
    other copy has the same pseudonyms. The key is part of the query plan: keep
    Spark's event logs inside the company.
    """
    out = out or fresh_folder(spark, "shared-events")
    events = scan_events(spark, table(data_dir, "web_events"), start, end)
    write_partitioned(shareable(events, (key or secrets.token_hex(32)).encode("utf-8")), out, "shard")
    return read_events(spark, out).select(*EVENT_SCHEMA.fieldNames())


# --- DuckDB statements of what the jobs return, over the tables as views ------------------------

_PATH = "coalesce(regexp_extract(page_location, '^https?://[^/#?]+([^#]*)', 1), '')"
_ALL_HITS = """SELECT user_pseudo_id, event_timestamp, event_name,
    (list_filter(event_params, lambda p: p.key = 'ga_session_id'))[1].value.int_value AS ga_session_id,
    (list_filter(event_params, lambda p: p.key = 'page_location'))[1].value.string_value AS page_location
  FROM web_events"""

# The first time of each step that lies after the first time of the one before.
ACQUISITION_FUNNEL_SQL = f"""WITH {sessions_cte("shard BETWEEN '20261201' AND '20261231'")},
begun AS (SELECT user_pseudo_id, ga_session_id, min(event_timestamp) AS started FROM ident GROUP BY ALL),
users AS (
  SELECT DISTINCT ON (user_pseudo_id) user_pseudo_id, started, channel
  FROM classified JOIN begun USING (user_pseudo_id, ga_session_id)
  WHERE channel <> '바이럴' ORDER BY user_pseudo_id, started, ga_session_id
),
hits AS (
  SELECT user_pseudo_id, event_timestamp AS hit_at, event_name, {_PATH} AS path FROM ({_ALL_HITS})
  JOIN users USING (user_pseudo_id) WHERE ga_session_id IS NOT NULL AND event_timestamp BETWEEN started AND started + 30 * 86400000000
),
one AS (SELECT user_pseudo_id, min(hit_at) AS t FROM hits WHERE event_name = 'page_view' AND starts_with(path, '/plans') GROUP BY ALL),
two AS (SELECT user_pseudo_id, min(hit_at) AS t FROM hits JOIN one USING (user_pseudo_id)
  WHERE hit_at > t AND event_name = 'page_view' AND starts_with(path, '/join') GROUP BY user_pseudo_id),
three AS (SELECT user_pseudo_id, min(hit_at) AS t FROM hits JOIN two USING (user_pseudo_id)
  WHERE hit_at > t AND event_name = 'purchase' GROUP BY user_pseudo_id),
reached AS (
  SELECT 0 AS step, user_pseudo_id FROM users UNION ALL SELECT 1, user_pseudo_id FROM one
  UNION ALL SELECT 2, user_pseudo_id FROM two UNION ALL SELECT 3, user_pseudo_id FROM three
)
SELECT channel, step::INT AS step, count(r.user_pseudo_id)::BIGINT AS users,
  count(r.user_pseudo_id) / max(count(r.user_pseudo_id)) OVER (PARTITION BY channel) AS share
FROM users u CROSS JOIN range(4) AS steps (step) LEFT JOIN reached r USING (step, user_pseudo_id) GROUP BY channel, step"""

# Every view is a move from the view before; each session's last view is also a move out.
FIRST_VISIT_PAGE_FLOW_SQL = f"""WITH {sessions_cte(JANUARY)},
views AS (
  SELECT DISTINCT user_pseudo_id, ga_session_id, event_timestamp, page_location FROM ident
  SEMI JOIN (SELECT * FROM classified WHERE channel <> '바이럴') USING (user_pseudo_id, ga_session_id)
  WHERE event_name = 'page_view' AND page_location IS NOT NULL
),
ordered AS (
  SELECT user_pseudo_id, ga_session_id, split_part({_PATH}, '?', 1) AS path,
    row_number() OVER (PARTITION BY user_pseudo_id, ga_session_id ORDER BY event_timestamp, page_location) AS n FROM views
),
moves AS (
  SELECT coalesce(a.user_pseudo_id, b.user_pseudo_id) || ' ' || coalesce(a.ga_session_id, b.ga_session_id) AS s, a.path AS from_path, b.path AS to_path
  FROM ordered a FULL JOIN ordered b ON a.user_pseudo_id = b.user_pseudo_id AND a.ga_session_id = b.ga_session_id AND b.n = a.n + 1
)
SELECT from_path, to_path, count(*)::BIGINT AS moves, count(DISTINCT s)::BIGINT AS sessions,
  count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
FROM moves GROUP BY from_path, to_path"""

CHANNEL_ANOMALIES_SQL = f"""WITH report AS ({report_sql("shard BETWEEN '20261128' AND '20270226'")}),
days AS (SELECT strftime(day, '%Y%m%d') AS session_date FROM range(DATE '2026-11-28', DATE '2027-02-27', INTERVAL 1 DAY) AS d (day)),
channels AS (SELECT DISTINCT channel FROM report WHERE level = 'date_channel' UNION ALL SELECT NULL),
filled AS (
  SELECT d.session_date, c.channel, coalesce(r.users, 0) AS users
  FROM days d CROSS JOIN channels c LEFT JOIN (SELECT * FROM report WHERE level IN ('date', 'date_channel')) r
    ON r.session_date = d.session_date AND r.channel IS NOT DISTINCT FROM c.channel
),
before AS (
  SELECT *, row_number() OVER (PARTITION BY channel ORDER BY session_date) > 28 AS enough,
    list(users) OVER (PARTITION BY channel ORDER BY session_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS others FROM filled
),
level AS (SELECT *, if(enough, list_aggregate(others, 'median'), NULL)::DOUBLE AS usual FROM before),
spreads AS (SELECT *, if(enough, list_aggregate(list_transform(others, lambda n: abs(n - usual)), 'median'), NULL)::DOUBLE AS spread FROM level)
SELECT session_date, channel, users::BIGINT AS users, usual, spread, abs(users - usual) > 5 * if(spread < 1, 1, spread) AS anomalous FROM spreads"""

RECONCILE_PURCHASES_SQL = f"""WITH hits AS (
  SELECT DISTINCT user_pseudo_id, ga_session_id, event_timestamp FROM ({_ALL_HITS}) WHERE event_name = 'purchase'
),
both_sides AS (
  SELECT p.event_timestamp, value, if(h.event_timestamp IS NULL, 'value_only', 'matched') AS status FROM purchase_values p
  LEFT JOIN hits h ON h.user_pseudo_id = p.user_pseudo_id AND h.ga_session_id = p.ga_session_id AND h.event_timestamp = p.event_timestamp
  UNION ALL
  SELECT event_timestamp, 0, 'hit_only' FROM hits h WHERE NOT EXISTS (FROM purchase_values p
    WHERE h.user_pseudo_id = p.user_pseudo_id AND h.ga_session_id = p.ga_session_id AND h.event_timestamp = p.event_timestamp)
)
SELECT strftime(make_timestamp(event_timestamp) + INTERVAL 9 HOUR, '%Y%m%d') AS day, status,
  count(*)::BIGINT AS purchases, coalesce(sum(value), 0)::BIGINT AS value
FROM both_sides GROUP BY ALL"""

# All sessions, whatever their number or landing page.
BUILD_USER_PROFILES_SQL = f"""WITH {sessions_cte("true")},
begun AS (SELECT user_pseudo_id, ga_session_id, min(event_timestamp) AS started FROM ident GROUP BY ALL),
traffic AS (
  SELECT user_pseudo_id, ga_session_id, started, session_number, coalesce(t.s, '(direct)') AS src, coalesce(t.m, '(none)') AS med, t.c AS up
  FROM sessions JOIN begun USING (user_pseudo_id, ga_session_id)
),
firsts AS (
  SELECT DISTINCT ON (user_pseudo_id) user_pseudo_id, coalesce(up, {RULE_CASE}) AS first_channel, src || ' / ' || med AS first_source_medium
  FROM traffic ORDER BY user_pseudo_id, started, ga_session_id
),
numbers AS (SELECT user_pseudo_id, coalesce(bool_or(session_number = 1), false) AS new_user, count(*)::BIGINT AS sessions FROM traffic GROUP BY ALL),
days AS (SELECT user_pseudo_id, min(event_date) AS first_seen, max(event_date) AS last_seen, count(DISTINCT event_date)::BIGINT AS active_days
  FROM ident GROUP BY ALL),
bought AS (SELECT user_pseudo_id, count(*) AS purchases, sum(value) AS value FROM purchase_values GROUP BY ALL)
SELECT user_pseudo_id, new_user, first_channel, first_source_medium, first_seen, last_seen, active_days, sessions,
  coalesce(purchases, 0)::BIGINT AS purchases, coalesce(value, 0)::BIGINT AS value
FROM firsts JOIN numbers USING (user_pseudo_id) JOIN days USING (user_pseudo_id) LEFT JOIN bought USING (user_pseudo_id)"""
