"""Reading the daily event exports with the declared nested schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstvisit.schema import EVENT_SCHEMA, EXPORT_LOG_SCHEMA, MONTH_REQUEST_SCHEMA


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """All event rows at ``path`` (a Parquet file or a folder partitioned by ``shard``).

    The schema is declared, never inferred, so ``shard`` stays a string and
    the nested columns can be pruned to the leaves a query uses.
    """
    return spark.read.schema(EVENT_SCHEMA).parquet(path)


def scan_events(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Event rows whose shard lies in the inclusive range [start, end], compared as text.

    The range tests the shard, not ``event_date``: a row filed late into an
    in-range shard is kept. On a shard-partitioned folder this is partition
    pruning; on a single file it is a pushed-down row-group filter.
    """
    return read_events(spark, path).where(F.col("shard").between(F.lit(start), F.lit(end)))


def read_export_log(spark: SparkSession, path: str) -> DataFrame:
    """Arrivals of the daily export tables: one row per created or re-exported table."""
    return spark.read.schema(EXPORT_LOG_SCHEMA).parquet(path)


def read_month_requests(spark: SparkSession, path: str) -> DataFrame:
    """Queue of scheduled and manual report requests."""
    return spark.read.schema(MONTH_REQUEST_SCHEMA).parquet(path)
