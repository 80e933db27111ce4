"""Analyses of sessions around the report: rule upkeep, segment effects, retention and trends.

Every count of users is an exact distinct count taken from user ids. Where a
day-window or a comparison is needed, rows are expanded by a small fixed
factor (at most seven days) and joined on equality keys, never by a range
join or a per-user collection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstvisit.functions.channels import rule_channel
from firstvisit.operators.classify import default_traffic
from firstvisit.spec import DEFAULT_SPEC, ReportSpec


def _day(c: str) -> F.Column:
    return F.to_date(F.col(c), "yyyyMMdd")


def _shard(c: F.Column) -> F.Column:
    return F.date_format(c, "yyyyMMdd")


def calendar_days(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One ``session_date`` row per calendar day of [start, end] (yyyyMMdd)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start), "yyyyMMdd"), F.to_date(F.lit(end), "yyyyMMdd"))).alias("d")
    ).select(_shard(F.col("d")).alias("session_date"))


def unassigned_pairs(segmented: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Kept first-visit sessions with no upstream label that no rule matches, by source/medium."""
    d = default_traffic(segmented, spec)
    rule = rule_channel("default_source", "default_medium", spec)
    pairs = d.where(F.col("upstream_channel").isNull() & (rule == F.lit(spec.fallback_channel))).select(
        "user_pseudo_id", F.concat(F.col("default_source"), F.lit(" / "), F.col("default_medium")).alias("source_medium")
    )
    return pairs.groupBy("source_medium").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.count_distinct("user_pseudo_id").cast("long").alias("users"),
    )


def label_agreement(sessions: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Sessions with an upstream label, counted per (upstream label, rule channel) with agreement."""
    d = default_traffic(sessions.where(F.col("upstream_channel").isNotNull()), spec)
    rule = rule_channel("default_source", "default_medium", spec)
    return (
        d.select("upstream_channel", rule.alias("rule_channel"))
        .groupBy("upstream_channel", "rule_channel")
        .agg(F.count(F.lit(1)).cast("long").alias("sessions"))
        .withColumn("agree", F.col("upstream_channel") == F.col("rule_channel"))
    )


def excluded_landings(first_visits: DataFrame, kept: DataFrame) -> DataFrame:
    """Per excluded landing path: sessions, users, and users who still have a kept session.

    ``first_visits`` are first-visit sessions with ``landing_path`` and
    ``excluded``; ``kept`` are the segment's kept sessions. Kept users are
    reduced to distinct ids before the equi-join on user.
    """
    dropped = first_visits.where(F.col("excluded")).select("user_pseudo_id", "landing_path")
    kept_users = kept.select("user_pseudo_id").distinct().withColumn("kept", F.lit(True))
    joined = dropped.join(kept_users, "user_pseudo_id", "left")
    return joined.groupBy("landing_path").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.count_distinct("user_pseudo_id").cast("long").alias("users"),
        F.count_distinct(F.when(F.col("kept"), F.col("user_pseudo_id"))).cast("long").alias("users_kept_elsewhere"),
    )


def midnight_crossings(sessions: DataFrame) -> DataFrame:
    """Sessions per session date, and those whose events carry two or more event dates.

    ``sessions`` must carry ``last_event_date`` (the session's maximum event
    date) next to ``session_date`` (its minimum).
    """
    crossing = F.col("last_event_date") != F.col("session_date")
    return sessions.groupBy("session_date").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.count_if(crossing).cast("long").alias("crossing"),
    )


def new_vs_returning(sessions: DataFrame) -> DataFrame:
    """Distinct new, returning and all users per session date.

    Sessions are first reduced to one row per (date, user) with two flags,
    so each day's three distinct counts become sums of one narrow shuffle.
    """
    per_user = sessions.groupBy("session_date", "user_pseudo_id").agg(
        F.max(F.coalesce(F.col("session_number") == F.lit(1), F.lit(False)).cast("int")).alias("is_new"),
        F.max(F.coalesce(F.col("session_number") > F.lit(1), F.lit(False)).cast("int")).alias("is_returning"),
    )
    return per_user.groupBy("session_date").agg(
        F.sum("is_new").cast("long").alias("new_users"),
        F.sum("is_returning").cast("long").alias("returning_users"),
        F.count(F.lit(1)).cast("long").alias("all_users"),
    )


def landing_page_users(classified: DataFrame) -> DataFrame:
    """Sessions and distinct users per landing path of kept, classified first-visit sessions."""
    return classified.groupBy("landing_path").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.count_distinct("user_pseudo_id").cast("long").alias("users"),
    )


def top_sources(classified: DataFrame, k: int) -> DataFrame:
    """For each channel, its ``k`` source/medium pairs with most distinct users over the range.

    Users are counted per pair first, so the ranking window sees one row
    per (channel, pair), which is bounded by the traffic vocabulary.
    """
    pairs = classified.groupBy("channel", "source_medium").agg(
        F.count_distinct("user_pseudo_id").cast("long").alias("users")
    )
    w = Window.partitionBy("channel").orderBy(F.col("users").desc(), F.col("source_medium").asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= F.lit(k)).select("channel", "rank", "source_medium", "users")


def rolling_users(classified: DataFrame, days: DataFrame, window_days: int = 7) -> DataFrame:
    """Distinct users per day and over the trailing ``window_days`` days, for every day in ``days``.

    Sessions dated outside ``days`` count nowhere. Each distinct (user, date)
    is expanded to the days whose window holds it; grouping those by day and
    user first makes both counts plain sums.
    """
    pairs = classified.select("user_pseudo_id", "session_date").distinct().join(
        F.broadcast(days.select("session_date")), "session_date", "left_semi")
    covered = pairs.select(
        "user_pseudo_id",
        "session_date",
        F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("ahead"),
    ).select(
        "user_pseudo_id",
        (F.col("ahead") == F.lit(0)).alias("same_day"),
        _shard(F.date_add(_day("session_date"), F.col("ahead"))).alias("day"),
    )
    users = covered.groupBy("day", "user_pseudo_id").agg(F.max("same_day").alias("same_day"))
    counts = users.groupBy("day").agg(F.count_if("same_day").alias("users_1d"), F.count("*").alias("users_7d"))
    return days.join(counts.withColumnRenamed("day", "session_date"), "session_date", "left").select(
        "session_date",
        F.coalesce(F.col("users_1d"), F.lit(0)).cast("long").alias("users_1d"),
        F.coalesce(F.col("users_7d"), F.lit(0)).cast("long").alias("users_7d"),
    )


def channel_shares(reports: DataFrame) -> DataFrame:
    """Each month's channel rows with the month total and share (NULL when the total is 0)."""
    total = F.max(F.when(F.col("level") == F.lit("total"), F.col("users"))).over(Window.partitionBy("month"))
    rows = reports.where(F.col("level").isin("total", "channel")).withColumn("total_users", total)
    share = F.when(F.col("total_users") != F.lit(0), F.col("users") / F.col("total_users"))
    return rows.where(F.col("level") == F.lit("channel")).select(
        "month", "channel", "users", "total_users", share.cast("double").alias("share")
    )


def session_lengths(classified: DataFrame) -> DataFrame:
    """Per channel: sessions, mean hits, mean and longest duration in seconds.

    ``classified`` must carry ``hits`` and ``duration_s`` per session.
    """
    return classified.groupBy("channel").agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.avg("hits").cast("double").alias("mean_hits"),
        F.avg("duration_s").cast("double").alias("mean_duration_s"),
        F.max("duration_s").cast("double").alias("max_duration_s"),
    )


def retention(sessions: DataFrame, start: str, end: str, horizon: int = 7) -> DataFrame:
    """New users per first-visit day in [start, end] and how many return within ``horizon`` days.

    A return is a session numbered above 1 dated one to ``horizon`` days
    later. Each distinct returning (user, date) is expanded to the first-visit
    days it credits, then equi-joined on (user, day), so no user's rows are
    paired with each other.
    """
    new = (
        sessions.where((F.col("session_number") == F.lit(1)) & F.col("session_date").between(start, end))
        .select("user_pseudo_id", "session_date")
        .distinct()
    )
    back = (
        sessions.where(F.col("session_number") > F.lit(1))
        .select("user_pseudo_id", "session_date")
        .distinct()
        .select(
            "user_pseudo_id",
            F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("lag"),
            _day("session_date").alias("d"),
        )
        .select("user_pseudo_id", _shard(F.date_sub(F.col("d"), F.col("lag"))).alias("session_date"))
        .where(F.col("session_date").between(start, end))
        .distinct()
        .withColumn("returned", F.lit(1))
    )
    joined = new.join(back, ["user_pseudo_id", "session_date"], "left")
    per_day = joined.groupBy("session_date").agg(
        F.count(F.lit(1)).cast("long").alias("new_users"),
        F.count("returned").cast("long").alias("returned_7d"),
    )
    return per_day.withColumn("rate", (F.col("returned_7d") / F.col("new_users")).cast("double"))


def channel_changes(reports: DataFrame, month: str, previous: str) -> DataFrame:
    """Channel users of ``month`` next to ``previous``, 0 where a channel is absent, and the change."""
    channels = reports.where(F.col("level") == F.lit("channel"))
    pivoted = channels.groupBy("channel").agg(
        F.coalesce(F.max(F.when(F.col("month") == F.lit(month), F.col("users"))), F.lit(0)).cast("long").alias("users"),
        F.coalesce(F.max(F.when(F.col("month") == F.lit(previous), F.col("users"))), F.lit(0))
        .cast("long")
        .alias("prev_users"),
    )
    return pivoted.withColumn("change", (F.col("users") - F.col("prev_users")).cast("long"))
