"""One row per session from identified events, with ordered first/last values as struct min/max."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firstvisit.spec import DEFAULT_SPEC, ReportSpec

SESSION_KEY = ["user_pseudo_id", "ga_session_id"]
SESSION_COLUMNS = [
    "user_pseudo_id",
    "ga_session_id",
    "session_date",
    "session_number",
    "source",
    "medium",
    "upstream_channel",
    "landing_url",
]


def session_aggregates(spec: ReportSpec = DEFAULT_SPEC) -> list[Column]:
    """Aggregates that summarise a session's events; all are mergeable min/max.

    * ``session_date``: earliest event date; ``session_number``: highest number.
    * ``last_traffic``: the whole (source, medium, upstream) tuple of the latest
      event where any is set; equal timestamps take the greatest tuple, NULL lowest.
    * ``first_view``: the URL of the earliest page view that has one; equal
      timestamps take the smallest URL.

    Being min/max, they combine map-side before the shuffle, give the same
    answer for repeated rows, and can merge partial sessions across batches.
    """
    any_set = F.col("source").isNotNull() | F.col("medium").isNotNull() | F.col("upstream_channel").isNotNull()
    is_view = (F.col("event_name") == F.lit(spec.page_view_event)) & F.col("page_location").isNotNull()
    return [
        F.min("event_date").alias("session_date"),
        F.max("ga_session_number").alias("session_number"),
        F.max(
            F.when(any_set, F.struct("event_timestamp", "source", "medium", "upstream_channel"))
        ).alias("last_traffic"),
        F.min(F.when(is_view, F.struct("event_timestamp", "page_location"))).alias("first_view"),
    ]


def finish_sessions(grouped: DataFrame, keep_before: list[str] | None = None,
                    keep_after: list[str] | None = None) -> DataFrame:
    """Unpack the struct aggregates into the session columns, keeping extra columns around them."""
    return grouped.select(
        *(keep_before or []),
        *SESSION_KEY,
        "session_date",
        "session_number",
        F.col("last_traffic.source").alias("source"),
        F.col("last_traffic.medium").alias("medium"),
        F.col("last_traffic.upstream_channel").alias("upstream_channel"),
        F.col("first_view.page_location").alias("landing_url"),
        *(keep_after or []),
    )


def sessionize(identified: DataFrame, spec: ReportSpec = DEFAULT_SPEC,
               extra_aggs: dict[str, Column] | None = None, extra_keys: list[str] | None = None) -> DataFrame:
    """Group identified events by (user, session id) into one row per session.

    ``extra_keys`` adds leading grouping columns (for example the shard's
    month, so a session that crosses months splits exactly as separate
    monthly runs split it). ``extra_aggs`` adds named aggregates, kept after
    the session columns.
    """
    extra_keys = list(extra_keys or [])
    extra_aggs = dict(extra_aggs or {})
    aggs = session_aggregates(spec) + [c.alias(n) for n, c in extra_aggs.items()]
    grouped = identified.groupBy(*extra_keys, *SESSION_KEY).agg(*aggs)
    return finish_sessions(grouped, extra_keys, list(extra_aggs))
