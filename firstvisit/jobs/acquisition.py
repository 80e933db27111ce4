"""Jobs on what first visits lead to, and on the upkeep of the channel rules.

Each function takes a SparkSession and a folder holding the export tables,
plus its own parameters, and returns a lazy DataFrame.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstvisit.functions.calendar import shard_month
from firstvisit.jobs.report import END, START, table
from firstvisit.jobs.sql_text import JANUARY, RULE_CASE, sessions_cte
from firstvisit.operators import acquisition, classify, segments
from firstvisit.plans import pipeline
from firstvisit.sources.events import read_events, scan_events
from firstvisit.spec import DEFAULT_CHANNEL_RULES, DEFAULT_SPEC, MESSAGE_ADS, ChannelRule, ReportSpec

# The default rules with e-mail counted among the message ads.
EMAIL_AS_MESSAGE = tuple(
    replace(rule, mediums=(*rule.mediums, "email")) if rule.label == MESSAGE_ADS else rule for rule in DEFAULT_CHANNEL_RULES)


def landing_page_conversion(spark: SparkSession, data_dir: str, start: str = START, end: str = END,
                            spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Share of first-visit sessions with a purchase, per landing path and channel."""
    events = scan_events(spark, table(data_dir, "web_events"), start, end)
    sessions = pipeline.sessions_of(events, spec, extra_aggs={"converted": F.max(F.col("event_name") == spec.conversion_event)})
    return acquisition.landing_conversions(classify.classify_sessions(segments.segment_sessions(sessions, spec), spec))


def acquisition_cohort_value(spark: SparkSession, data_dir: str, start: str = "20261201", end: str = "20261231",
                             days: int = 30, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """What users acquired in a range are worth: buyers and value within ``days`` of the first session, by channel."""
    events = scan_events(spark, table(data_dir, "web_events"), start, end)
    sessions = pipeline.sessions_of(events, spec, extra_aggs={"started": F.min("event_timestamp")})
    classified = classify.classify_sessions(segments.segment_sessions(sessions, spec), spec)
    purchases = spark.read.parquet(table(data_dir, "purchase_values")).select("user_pseudo_id", "event_timestamp", "value")
    return acquisition.cohort_value(classified, purchases, days)


def channel_rule_coverage_by_month(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """How many first-visit users got their channel from the upstream label, from a rule, or from neither."""
    events = read_events(spark, table(data_dir, "web_events"))
    months = events.select(shard_month("shard").alias("month")).distinct()
    return acquisition.rule_coverage(pipeline.classified_of(events, spec, by_month=True), months, spec)


def channel_rule_preview(spark: SparkSession, data_dir: str, new_rules: tuple[ChannelRule, ...] = EMAIL_AS_MESSAGE,
                         spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """How many first-visit sessions and users of each month an edit of the channel rules would move."""
    sessions = pipeline.sessions_of(read_events(spark, table(data_dir, "web_events")), spec, by_month=True)
    return acquisition.rule_changes(segments.segment_sessions(sessions, spec), spec, replace(spec, channel_rules=new_rules))


# --- DuckDB statements of what the jobs return, over the tables as views ------------------------

# Kept first-visit sessions of January with a purchase among their events.
LANDING_PAGE_CONVERSION_SQL = f"""WITH {sessions_cte(JANUARY)},
bought AS (SELECT DISTINCT user_pseudo_id, ga_session_id FROM ident WHERE event_name = 'purchase')
SELECT landing_path, channel, count(*)::BIGINT AS sessions, count(b.ga_session_id)::BIGINT AS conversions,
  count(b.ga_session_id) / count(*) AS conversion_rate
FROM classified c LEFT JOIN bought b USING (user_pseudo_id, ga_session_id)
WHERE channel <> '바이럴' GROUP BY ALL"""

# Users acquired in December and their purchases in the 30 days from their first session on.
ACQUISITION_COHORT_VALUE_SQL = f"""WITH {sessions_cte("shard BETWEEN '20261201' AND '20261231'")},
begun AS (SELECT user_pseudo_id, ga_session_id, min(event_timestamp) AS started FROM ident GROUP BY ALL),
users AS (
  SELECT DISTINCT ON (user_pseudo_id) user_pseudo_id, started, channel
  FROM classified JOIN begun USING (user_pseudo_id, ga_session_id)
  WHERE channel <> '바이럴' ORDER BY user_pseudo_id, started, ga_session_id
)
SELECT channel, count(DISTINCT u.user_pseudo_id)::BIGINT AS new_users, count(DISTINCT p.user_pseudo_id)::BIGINT AS buyers,
  count(p.purchase_id)::BIGINT AS purchases, coalesce(sum(p.value), 0)::BIGINT AS value,
  coalesce(sum(p.value), 0) / count(DISTINCT u.user_pseudo_id) AS value_per_user
FROM users u LEFT JOIN purchase_values p
  ON p.user_pseudo_id = u.user_pseudo_id AND p.event_timestamp BETWEEN started AND started + 30 * 86400000000
GROUP BY channel"""

# Users of each month by where the channel of their sessions comes from.
CHANNEL_RULE_COVERAGE_BY_MONTH_SQL = f"""WITH {sessions_cte("true", by_month=True)},
kinds AS (
  SELECT month, user_pseudo_id, up IS NOT NULL AS label, up IS NULL AND {RULE_CASE} = 'Unassigned' AS fallen
  FROM defaulted WHERE coalesce(up, {RULE_CASE}) <> '바이럴'
)
SELECT month, count(DISTINCT user_pseudo_id)::BIGINT AS total_users,
  count(DISTINCT user_pseudo_id) FILTER (label)::BIGINT AS label_users,
  count(DISTINCT user_pseudo_id) FILTER (NOT label AND NOT fallen)::BIGINT AS rule_users,
  count(DISTINCT user_pseudo_id) FILTER (fallen)::BIGINT AS unassigned_users,
  label_users / nullif(total_users, 0) AS label_share, rule_users / nullif(total_users, 0) AS rule_share,
  unassigned_users / nullif(total_users, 0) AS unassigned_share
FROM (SELECT DISTINCT month FROM ev) LEFT JOIN kinds USING (month) GROUP BY month"""

# Only sessions that no earlier rule takes can move to the message ads by their medium.
CHANNEL_RULE_PREVIEW_SQL = f"""WITH {sessions_cte("true", by_month=True)},
both_rules AS (
  SELECT month, user_pseudo_id, coalesce(up, {RULE_CASE}) AS old_channel,
    CASE WHEN up IS NULL AND lower(med) = 'email' AND old_channel NOT IN
      ('직접유입(Direct)', '브랜드검색광고(bsa)', '검색광고', '자연유입(Organic Search)') THEN '메세지광고' ELSE old_channel END AS new_channel
  FROM defaulted
)
SELECT month, old_channel, new_channel, count(*)::BIGINT AS sessions, count(DISTINCT user_pseudo_id)::BIGINT AS users
FROM both_rules GROUP BY ALL"""
