"""Checks of the raw exports: malformed rows, copies, late filing, arrival lag and heavy users.

They read raw rows (not sessions), so each is one scan plus one or two
shuffles keyed by something that spreads well: the hash of a row, a shard, a
(shard, day) pair or a user. Nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from firstvisit.functions.calendar import day_end_instant, shard_month
from firstvisit.functions.params import has_int_param, has_repeated_key, param_value
from firstvisit.schema import EVENT_SCHEMA

RAW_COLUMNS = EVENT_SCHEMA.fieldNames()


def _flag(cond) -> F.Column:
    return F.coalesce(cond, F.lit(False)).cast("long")


def _presence(value: Column, kind: DataType) -> list[Column]:
    """What a hash of ``value`` leaves out: which of its parts are NULL, and the lengths of its arrays."""
    if isinstance(kind, StructType):
        return [value.isNull(), *(mark for f in kind.fields for mark in _presence(value[f.name], f.dataType))]
    if isinstance(kind, ArrayType):
        parts = F.transform(value, lambda part: F.struct(*_presence(part, kind.elementType)))
        return [F.coalesce(F.size(value), F.lit(-1)), parts]
    return [value.isNull()]


def row_copies(events: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of each distinct raw row once, with ``copies``: how often it occurs (NULL equals NULL).

    Rows are the same if their shard, their time in microseconds and a 64-bit
    hash of all columns, nested ones included, are equal. So a row is shuffled
    without its parameters; the shuffle is keyed by the hash, so no user or
    shard can skew it, and repeated rows are combined map-side before.
    """
    marks = [mark for f in EVENT_SCHEMA.fields for mark in _presence(F.col(f.name), f.dataType)]
    kept = events.select("shard", "event_timestamp", *columns, F.xxhash64(*RAW_COLUMNS, *marks).alias("row_hash"))
    return kept.groupBy(*kept.columns).agg(F.count(F.lit(1)).alias("copies")).drop("row_hash")


def event_quality(events: DataFrame) -> DataFrame:
    """Per shard: all rows and the rows that cannot form sessions or carry malformed parameters.

    Flags are kept as the bits of one number per distinct row and weighted by
    its copies, so the repeat count and the per-flag counts come out of one pass.
    """
    bag = F.col("event_params")
    sid_entry = F.filter(bag, lambda p: p["key"] == F.lit("ga_session_id"))
    as_text = F.exists(
        sid_entry, lambda p: p["value"]["int_value"].isNull() & p["value"]["string_value"].isNotNull()
    )
    flags = {
        "null_user": F.col("user_pseudo_id").isNull(),
        "empty_user": F.col("user_pseudo_id") == F.lit(""),
        "null_bag": bag.isNull(),
        "empty_bag": F.size(bag) == F.lit(0),
        "no_session_id": ~has_int_param(bag, "ga_session_id"),
        "session_id_as_text": as_text,
        "no_session_number": ~has_int_param(bag, "ga_session_number"),
        "repeated_key": has_repeated_key(bag),
    }
    copies = F.col("copies")
    bits = reduce(Column.bitwiseOR, [F.shiftleft(_flag(c), i) for i, c in enumerate(flags.values())])
    per_shard = row_copies(events, bits.alias("flags")).groupBy("shard").agg(
        F.sum(copies).alias("rows"),
        *[F.sum(F.getbit("flags", F.lit(i)) * copies).alias(name) for i, name in enumerate(flags)],
        F.sum(copies - F.lit(1)).alias("repeated_rows"),
    )
    return per_shard.select("shard", *[F.col(c).cast("long").alias(c) for c in ["rows", *flags, "repeated_rows"]])


def duplicate_rows(events: DataFrame) -> DataFrame:
    """Raw rows that occur two or more times, with their number of copies."""
    return (
        row_copies(events, "user_pseudo_id", "event_name")
        .where(F.col("copies") >= F.lit(2))
        .select("user_pseudo_id", "event_timestamp", "event_name", "shard", F.col("copies").cast("long"))
    )


def late_filed(events: DataFrame) -> DataFrame:
    """Rows whose shard differs from their event day, counted per (shard, event_date)."""
    days = F.datediff(F.to_date("shard", "yyyyMMdd"), F.to_date("event_date", "yyyyMMdd"))
    return (
        events.where(F.col("shard") != F.col("event_date"))
        .groupBy("shard", "event_date")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .withColumn("days_late", days.cast("int"))
    )


def arrival_lag(log: DataFrame, zone: str, late_hours: float = 72.0) -> DataFrame:
    """Every calendar day of the export span with its first and last arrival, exports and lag.

    Lag is measured from the end of the day in ``zone`` to the first
    arrival. Days with no export keep their row with NULL times and 0
    exports. The log has one row per arrival, so it is small.
    """
    per_shard = log.groupBy("shard").agg(
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.count(F.lit(1)).alias("exports"),
    )
    span = log.agg(F.min("shard").alias("lo"), F.max("shard").alias("hi"))
    days = span.select(
        F.explode(F.sequence(F.to_date("lo", "yyyyMMdd"), F.to_date("hi", "yyyyMMdd"))).alias("day")
    ).select(F.date_format("day", "yyyyMMdd").alias("shard"))
    lag = (F.unix_micros(F.col("first_exported_at")) - F.unix_micros(day_end_instant("shard", zone))) / F.lit(3.6e9)
    return days.join(per_shard, "shard", "left").select(
        "shard",
        "first_exported_at",
        "last_exported_at",
        F.coalesce(F.col("exports"), F.lit(0)).cast("long").alias("exports"),
        lag.cast("double").alias("lag_hours"),
        (lag > F.lit(late_hours)).alias("late"),
    )


def top_users_by_rows(events: DataFrame, k: int) -> DataFrame:
    """The ``k`` users with most raw rows, ties by user id, with their distinct integer session ids.

    The per-user counts are partial-aggregated map-side, so the one user who
    holds a large share of all rows costs one small state per task; the
    top-k itself is a distributed take-ordered, and only k rows are ranked.
    """
    sid = param_value("event_params", "ga_session_id", "int_value", on_duplicate="first")
    per_user = (
        events.where(F.col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", sid.alias("sid"))
        .groupBy("user_pseudo_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("sid").alias("sessions"))
    )
    top = per_user.orderBy(F.col("rows").desc(), F.col("user_pseudo_id").asc()).limit(k)
    w = Window.orderBy(F.col("rows").desc(), F.col("user_pseudo_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_pseudo_id",
        F.col("rows").cast("long"),
        F.col("sessions").cast("long"),
    )


def month_spanning_sessions(identified: DataFrame) -> DataFrame:
    """Sessions whose events are filed in shards of two or more calendar months."""
    return (
        identified.groupBy("user_pseudo_id", "ga_session_id")
        .agg(
            F.min("shard").alias("first_shard"),
            F.max("shard").alias("last_shard"),
            F.count(F.lit(1)).cast("long").alias("events"),
            F.count_distinct(shard_month("shard")).cast("long").alias("months"),
        )
        .where(F.col("months") >= F.lit(2))
    )
