"""The completeness gate: requested periods, shards present per month and the verdict.

All of it reads only the ``shard`` column (a partition column on a shard
partitioned dataset), so it runs before, and much cheaper than, the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstvisit.functions.calendar import (
    is_valid_month,
    month_end_shard,
    month_first_day,
    month_start_shard,
    previous_month_of,
    shard_month,
)
from firstvisit.functions.params import repeats_parameter
from firstvisit.spec import DEFAULT_SPEC, ReportSpec


def months_frame(spark: SparkSession, months: list[str]) -> DataFrame:
    """A one-column ``month`` table of distinct requested months (a small parameter table)."""
    return spark.createDataFrame([(m,) for m in sorted(set(months))], "month string")


def report_periods(requests: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Each request's resolved month and inclusive shard bounds.

    A NULL or empty month means the month before ``requested_at``'s date in
    the property's zone. Otherwise the text must be exactly 'yyyy-MM' with a
    month 01-12, untrimmed. Invalid requests keep their row with NULL bounds.
    """
    raw = F.col("month")
    resolved = F.when(raw.isNull() | (raw == F.lit("")), previous_month_of("requested_at", spec.time_zone)).otherwise(raw)
    with_month = requests.withColumn("_resolved", resolved)
    valid = is_valid_month("_resolved")
    good = F.when(valid, F.col("_resolved"))
    return with_month.select(
        "request_id",
        good.alias("month"),
        valid.alias("valid"),
        F.when(valid, month_start_shard(good)).alias("start_shard"),
        F.when(valid, month_end_shard(good)).alias("end_shard"),
    )


def shard_inventory(events: DataFrame, months: DataFrame) -> DataFrame:
    """(month, shard) for every distinct shard present in a requested month.

    A shard exists only through its rows. The requested months are a small
    table joined on the derived month; Catalyst broadcasts it.
    """
    shards = events.select("shard").distinct().withColumn("month", shard_month("shard"))
    return shards.join(F.broadcast(months.select("month").distinct()), "month").select("month", "shard")


def preflight(events: DataFrame, months: DataFrame, allow_partial: bool = False, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The first reason why each month can't be published: no shards, its last day missing, or a repeated parameter.

    ``repeated_param_rows`` counts rows with a user that hold one of the
    report's parameters more than once; the report would stop at them.
    """
    repeated = F.col("user_pseudo_id").isNotNull() & repeats_parameter("event_params", spec)
    found = events.groupBy(shard_month("shard").alias("month")).agg(
        F.max("shard").alias("newest_shard"), F.count_if(repeated).alias("repeated_param_rows"))
    last = F.col("expected_last_shard")
    reason = (
        F.when(F.col("newest_shard").isNull(), "no_shards")
        .when((F.col("newest_shard") != last) & F.lit(not allow_partial), "last_day_missing")
        .when(F.col("repeated_param_rows") > 0, "repeated_parameter")
        .otherwise("ok")
    )
    return months.withColumn("expected_last_shard", month_end_shard("month")).join(found, "month", "left").select(
        "month", reason.alias("reason"), "expected_last_shard", "newest_shard",
        F.coalesce("repeated_param_rows", F.lit(0)).alias("repeated_param_rows"))


def month_completeness(inventory: DataFrame, months: DataFrame, allow_partial: bool = False) -> DataFrame:
    """Days present, first and last shard, missing days, partial flag and verdict per month.

    ``partial`` means the month's last calendar day has no shard. A month with
    no shard fails; a partial month fails unless ``allow_partial``. Gaps
    before the last day do not fail it but are counted in ``missing_days``.
    """
    per_month = inventory.groupBy("month").agg(
        F.count("shard").alias("days_available"),
        F.min("shard").alias("first_shard"),
        F.max("shard").alias("last_shard"),
    )
    requested = months.select("month").distinct()
    days_in_month = F.dayofmonth(F.last_day(month_first_day("month")))
    joined = requested.join(per_month, "month", "left")
    days = F.coalesce(F.col("days_available"), F.lit(0)).cast("long")
    partial = F.coalesce(F.col("last_shard") != month_end_shard("month"), F.lit(True))
    verdict = (
        F.when(days == 0, F.lit("fail"))
        .when(partial & F.lit(not allow_partial), F.lit("fail"))
        .otherwise(F.lit("pass"))
    )
    return joined.select(
        "month",
        days.alias("days_available"),
        "first_shard",
        "last_shard",
        (days_in_month - days).cast("long").alias("missing_days"),
        partial.alias("partial"),
        verdict.alias("verdict"),
    )
