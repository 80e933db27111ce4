"""What first visits lead to, and where their channels come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstvisit.functions.calendar import local_date
from firstvisit.operators.classify import assign_channels, default_traffic
from firstvisit.spec import ReportSpec

DAY_MICROS = 24 * 3600 * 1_000_000


def landing_conversions(classified: DataFrame) -> DataFrame:
    """Sessions and those that converted (boolean ``converted``) per landing path and channel."""
    counts = classified.groupBy("landing_path", "channel").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("converted").alias("conversions"))
    return counts.withColumn("conversion_rate", F.col("conversions") / F.col("sessions"))


def acquired_users(classified: DataFrame) -> DataFrame:
    """(user_pseudo_id, started, channel): each user's earliest first-visit session, given their starts in microseconds."""
    earliest = F.min(F.struct("started", "ga_session_id", "channel")).alias("first")
    return classified.groupBy("user_pseudo_id").agg(earliest).select("user_pseudo_id", "first.started", "first.channel")


def cohort_value(classified: DataFrame, purchases: DataFrame, days: int) -> DataFrame:
    """Per acquisition channel: new users, how many bought within ``days`` of their first session, and for how much.

    ``classified`` has first-visit sessions with their start in microseconds
    (``started``); a user belongs to the channel of the earliest. Every
    purchase meets at most one row of its user, so a busy buyer's rows don't
    multiply, and purchases are summed per user before they are moved on.
    """
    users = acquired_users(classified)
    since = F.col("event_timestamp") - F.col("started")
    bought = purchases.join(users, "user_pseudo_id").where(since.between(0, days * DAY_MICROS))
    bought = bought.groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    totals = users.join(bought, "user_pseudo_id", "left").groupBy("channel").agg(
        F.count(F.lit(1)).alias("new_users"), F.count("purchases").alias("buyers"),
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"), F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    return totals.withColumn("value_per_user", F.col("value") / F.col("new_users"))


def rule_coverage(classified: DataFrame, months: DataFrame, spec: ReportSpec) -> DataFrame:
    """Per month, first-visit users whose channel is the upstream label, comes from a rule, or is neither.

    A user counts in every kind that one of their sessions has. ``months``
    lists the months that must have a row.
    """
    label = F.col("upstream_channel").isNotNull()
    fallen = ~label & (F.col("rule_channel") == F.lit(spec.fallback_channel))
    kinds = {"label": label, "rule": ~label & ~fallen, "unassigned": fallen}
    users = classified.groupBy("month", "user_pseudo_id").agg(*(F.bool_or(kind).alias(name) for name, kind in kinds.items()))
    counts = users.groupBy("month").agg(
        F.count(F.lit(1)).alias("total_users"), *(F.count_if(name).alias(f"{name}_users") for name in kinds))
    counts = months.join(counts, "month", "left").na.fill(0)
    total = F.when(F.col("total_users") > 0, F.col("total_users"))
    return counts.withColumns({f"{name}_share": F.col(f"{name}_users") / total for name in kinds})


def rule_changes(segmented: DataFrame, old: ReportSpec, new: ReportSpec) -> DataFrame:
    """Sessions and users per month that move from a channel to another when the rules of ``new`` replace those of ``old``."""
    defaulted = default_traffic(segmented, old)
    both = assign_channels(defaulted, old).withColumnRenamed("channel", "old_channel")
    both = assign_channels(both, new).withColumnRenamed("channel", "new_channel")
    return both.groupBy("month", "old_channel", "new_channel").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_pseudo_id").alias("users"))


def reconciled_purchases(purchases: DataFrame, hits: DataFrame, zone: str) -> DataFrame:
    """Purchases and their value per day, by whether the recorded purchase, its hit in the events, or both exist.

    Both tables have user_pseudo_id, ga_session_id and event_timestamp; a row
    and a hit match if all three are equal, so a null matches nothing.
    """
    key = ["user_pseudo_id", "ga_session_id", "event_timestamp"]
    hits = hits.select(*(F.col(name).alias(f"hit_{name}") for name in key)).distinct().withColumn("hit", F.lit(True))
    recorded = purchases.select(*key, F.coalesce("value", F.lit(0)).alias("value"), F.lit(True).alias("recorded"))
    equal = [F.col(name) == F.col(f"hit_{name}") for name in key]
    status = F.when(F.col("recorded") & F.col("hit"), "matched").when(F.col("recorded"), "value_only").otherwise("hit_only")
    day = F.date_format(local_date(F.timestamp_micros(F.coalesce("event_timestamp", "hit_event_timestamp")), zone), "yyyyMMdd")
    return recorded.join(hits, equal, "full").groupBy(day.alias("day"), status.alias("status")).agg(
        F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("value"), F.lit(0)).alias("value"))


def user_profiles(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per user with a session: first channel, activity and purchases.

    ``sessions`` are classified and have ``started`` (microseconds) and
    ``dates``, the days of their events. Purchases are summed per user before
    they meet the users.
    """
    first = F.min(F.struct("started", "ga_session_id", "channel", "source_medium")).alias("first")
    # Equal lists of days are kept once, so what a busy user collects is bounded by the calendar.
    days = F.array_distinct(F.flatten(F.collect_set("dates"))).alias("days")
    users = sessions.groupBy("user_pseudo_id").agg(
        first, days, F.coalesce(F.bool_or(F.col("session_number") == 1), F.lit(False)).alias("new_user"), F.count(F.lit(1)).alias("sessions"))
    bought = purchases.groupBy("user_pseudo_id").agg(F.count(F.lit(1)).alias("purchases"), F.sum("value").alias("value"))
    return users.join(bought, "user_pseudo_id", "left").select(
        "user_pseudo_id", "new_user", F.col("first.channel").alias("first_channel"), F.col("first.source_medium").alias("first_source_medium"),
        F.array_min("days").alias("first_seen"), F.array_max("days").alias("last_seen"), F.size("days").cast("long").alias("active_days"),
        "sessions", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("purchases", "value")))
