"""Exact distinct users at the report's five grouping levels, and the report's orderings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstvisit.functions.channels import channel_rank
from firstvisit.operators.ranking import with_positions
from firstvisit.spec import DEFAULT_SPEC, LEVEL_BY_GROUPING_ID, ReportSpec

REPORT_DIMS = ["session_date", "channel", "source_medium"]
GROUPING_SETS = [
    ["session_date", "channel", "source_medium"],
    ["session_date", "channel"],
    ["session_date"],
    ["channel"],
    [],
]
LEVEL_ORDER = ["channel", "date", "date_channel", "detail", "total"]


def level_label(gid_col: str = "gid"):
    expr = None
    for gid, name in LEVEL_BY_GROUPING_ID.items():
        cond = F.col(gid_col) == F.lit(gid)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def users_by_levels(classified: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Exact distinct users per grouping set, labelled by level from grouping flags.

    One statement computes all five sets: Catalyst expands each row once per
    set and de-duplicates (set, dims, user) with a partial aggregate before
    the shuffle, so a hot user is combined map-side and the total level is
    spread by user id. Levels are counted from users, never summed from finer
    ones. ``keys`` (for example ``month``) are added to every grouping set, so
    many independent reports come out of one pass; they are never rolled up,
    so their bits of the grouping id are 0 and the level ids stay the same.
    """
    keys = list(keys or [])
    sets = [keys + s for s in GROUPING_SETS]
    grouped = classified.groupingSets(sets, *keys, *REPORT_DIMS).agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        F.grouping_id(*keys, *REPORT_DIMS).alias("gid"),
    )
    return grouped.select(
        *keys,
        level_label("gid").alias("level"),
        *REPORT_DIMS,
        F.col("users").cast("long").alias("users"),
    )


def ensure_total(report: DataFrame, spark_keys: DataFrame | None = None, keys: list[str] | None = None) -> DataFrame:
    """Guarantees a 'total' row per report: grouping sets return nothing on empty input.

    ``spark_keys`` lists the report keys (for example months) that must have a
    total. Zero totals are unioned in and the larger value kept per group.
    The grouping runs over the report's aggregated rows (bounded by days x
    channels x sources), read once, so the pipeline behind them runs once.
    """
    keys = list(keys or [])
    spark = report.sparkSession
    if spark_keys is None:
        zero = spark.range(1).select(*[F.lit(None).cast("string").alias(k) for k in keys])
    else:
        zero = spark_keys.select(*keys)
    zero = zero.select(
        *keys,
        F.lit("total").alias("level"),
        *[F.lit(None).cast("string").alias(d) for d in REPORT_DIMS],
        F.lit(0).cast("long").alias("users"),
    )
    return (
        report.unionByName(zero)
        .groupBy(*keys, "level", *REPORT_DIMS)
        .agg(F.max("users").alias("users"))
        .select(*report.columns)
    )


def report_level(report: DataFrame, level: str) -> DataFrame:
    """One level with only its own columns; ``session_date`` is named ``date``; rolled-up columns NULL."""
    return report.where(F.col("level") == F.lit(level)).select(
        F.col("session_date").alias("date"), "channel", "source_medium", "users"
    )


def order_report(report: DataFrame) -> DataFrame:
    """Report rows with their 1-based published position: level as text, then dims, NULL first."""
    ranked = with_positions(report, *(F.col(c).asc_nulls_first() for c in ["level", *REPORT_DIMS]))
    return ranked.select("position", *report.columns)


def ordered_channel_totals(report: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """'channel' rows with display rank and 1-based position by rank, then label."""
    channels = report.where(F.col("level") == F.lit("channel")).select(
        "channel", "users", channel_rank("channel", spec).alias("rank")
    )
    w = Window.orderBy(F.col("rank").asc(), F.col("channel").asc_nulls_first())
    return channels.withColumn("position", F.row_number().over(w).cast("int"))
