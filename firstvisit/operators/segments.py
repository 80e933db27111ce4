"""The first-visit segment: sessions numbered 1 that do not land on login or account pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstvisit.functions.urls import is_excluded_landing, landing_path
from firstvisit.spec import DEFAULT_SPEC, ReportSpec


def first_visit_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions whose highest session number is exactly 1 (NULL and others dropped).

    The test runs on the session's aggregated number, so it must follow
    sessionizing: filtering events first would admit sessions numbered {1, 2}.
    """
    return sessions.where(F.col("session_number") == F.lit(1))


def with_landing_path(sessions: DataFrame) -> DataFrame:
    """Adds ``landing_path``: the landing URL's path plus query, '' when there is none."""
    return sessions.withColumn("landing_path", landing_path("landing_url"))


def exclude_landings(sessions: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Drops sessions landing on an excluded page; the users' other sessions stay."""
    return sessions.where(~is_excluded_landing("landing_path", spec))


def segment_sessions(sessions: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Kept first-visit sessions with their landing path, all session columns retained."""
    return exclude_landings(with_landing_path(first_visit_sessions(sessions)), spec)
