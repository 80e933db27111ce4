"""The estimated report against the exact report: same rows, each estimate within 5% + 1 user."""

from __future__ import annotations

from pyspark.sql import functions as F

from firstvisit.jobs import analytics, report

KEYS = ["level", "session_date", "channel", "source_medium"]


def _check(spark, folder):
    exact = report.first_visit_report(spark, folder)
    estimated = analytics.approx_first_visit_report(spark, folder)
    joined = exact.join(estimated, [exact[k].eqNullSafe(estimated[k]) for k in KEYS], "full_outer")
    assert joined.where(F.col("users").isNull() | F.col("users_estimate").isNull()).count() == 0
    off = F.abs(F.col("users_estimate") - F.col("users")) > F.lit(0.05) * F.col("users") + F.lit(1)
    assert joined.where(off).count() == 0
    assert exact.count() == estimated.count()


def test_estimates_within_bound_sf001(spark, sf001):
    _check(spark, sf001)


def test_estimates_within_bound_odd(spark, odd):
    _check(spark, odd)
