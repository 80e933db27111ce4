"""The first-visit report as one lazy chain of DataFrame transformations.

events -> flatten -> identify -> sessionize -> first visits -> landing
exclusion -> defaulted traffic and channel -> channel exclusion -> exact
distinct users at five levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstvisit.functions.calendar import shard_month
from firstvisit.operators.classify import classify_sessions
from firstvisit.operators.flatten import flatten_events, identified_events
from firstvisit.operators.report import ensure_total, users_by_levels
from firstvisit.operators.segments import segment_sessions
from firstvisit.operators.sessions import sessionize
from firstvisit.spec import DEFAULT_SPEC, ReportSpec


def sessions_of(events: DataFrame, spec: ReportSpec = DEFAULT_SPEC, by_month: bool = False,
                extra_aggs: dict | None = None) -> DataFrame:
    """Sessions of already range-cut events.

    With ``by_month`` the shard's month joins the session key, so a session
    whose shards span two months splits exactly as two monthly runs split it.
    """
    flat = identified_events(flatten_events(events, spec))
    keys = None
    if by_month:
        flat = flat.withColumn("month", shard_month("shard"))
        keys = ["month"]
    return sessionize(flat, spec, extra_aggs=extra_aggs, extra_keys=keys)


def classified_of(events: DataFrame, spec: ReportSpec = DEFAULT_SPEC, by_month: bool = False) -> DataFrame:
    """Kept, classified first-visit sessions of range-cut events."""
    return classify_sessions(segment_sessions(sessions_of(events, spec, by_month), spec), spec)


def first_visit_report(events: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The five-level report of range-cut events; the total row always exists."""
    classified = classified_of(events, spec).select("user_pseudo_id", "session_date", "channel", "source_medium")
    return ensure_total(users_by_levels(classified))


def monthly_reports(events: DataFrame, months: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """One independent five-level report per shard month, in a single pass.

    ``months`` (column ``month``) lists the months that must each carry a
    total row. Events should already be limited to those months' shards.
    """
    classified = classified_of(events, spec, by_month=True).select(
        "month", "user_pseudo_id", "session_date", "channel", "source_medium"
    )
    return ensure_total(users_by_levels(classified, keys=["month"]), months.select("month").distinct(), ["month"])


def month_filter(months: list[str]):
    """Shard predicate selecting whole calendar months, as ranges the scan can push down."""
    from firstvisit.functions.calendar import month_bounds

    cond = None
    for m in sorted(set(months)):
        start, end = month_bounds(m)
        c = F.col("shard").between(F.lit(start), F.lit(end))
        cond = c if cond is None else cond | c
    return cond if cond is not None else F.lit(False)
