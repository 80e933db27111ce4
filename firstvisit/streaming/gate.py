"""The completeness gate followed as a stream over arriving export-log rows.

A streaming aggregation keyed by month keeps, per month, the set of shards
seen (at most 31 values) and the earliest arrival of the month's last
calendar day. Re-exports add nothing to the set and cannot lower an earlier
arrival, so they change neither figure. Each micro-batch appends the months
it changed to an update table; the latest update per month is its status,
and a month becomes publishable in the batch where ``passed_at`` first
appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firstvisit.functions.calendar import month_end_shard, shard_month
from firstvisit.schema import EXPORT_LOG_SCHEMA

STATUS_COLUMNS = ["month", "days_available", "last_day_present", "passed_at"]


def gate_status(log: DataFrame) -> DataFrame:
    """Per-month gate figures of export-log rows (a stream or a static table)."""
    with_month = log.withColumn("month", shard_month("shard"))
    is_last = F.col("shard") == month_end_shard("month")
    grouped = with_month.groupBy("month").agg(
        F.collect_set("shard").alias("shards"),
        F.min(F.when(is_last, F.col("exported_at"))).alias("passed_at"),
    )
    return grouped.select(
        "month",
        F.size("shards").cast("long").alias("days_available"),
        F.col("passed_at").isNotNull().alias("last_day_present"),
        "passed_at",
    )


def log_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Export-log files landing in ``landing_dir`` as a stream."""
    reader = spark.readStream.schema(EXPORT_LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_gate_status(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    files_per_batch: int | None = None) -> None:
    """Processes every log file not yet seen, appending changed months per batch, then stops.

    The state store and the stream checkpoint carry the per-month state across
    runs; a batch replayed after a crash appends rows equal to those it
    appended before, which :func:`read_gate_status` reads as one.
    """

    def record(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(out_dir)

    query = (
        gate_status(log_stream(spark, landing_dir, files_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(record)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_gate_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest status per month: month, days_available, last_day_present, passed_at."""
    updates = spark.read.parquet(out_dir)
    latest = Window.partitionBy("month").orderBy(F.col("batch_id").desc())
    current = updates.withColumn("rank", F.row_number().over(latest)).where(F.col("rank") == 1)
    return current.select(*STATUS_COLUMNS)


def publishable_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The micro-batch in which each month first became publishable, with its passing arrival."""
    return (
        spark.read.parquet(out_dir)
        .where(F.col("last_day_present"))
        .groupBy("month")
        .agg(F.min("batch_id").alias("batch_id"), F.min("passed_at").alias("passed_at"))
    )
