"""Gating, assembling and publishing monthly report documents, and the month index.

One code path serves a single month, a backfill of many months and a resumed
backfill: gate every requested month from the shard column alone, compute the
reports of the passing months in one pass (the month is part of the session
key and of every grouping set), write each month's document and record it in a
progress log, and write the index last.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstvisit.functions.calendar import check_month, local_stamp, month_end_shard, month_start_shard
from firstvisit.functions.channels import channel_rank
from firstvisit.operators.gate import month_completeness, months_frame, shard_inventory
from firstvisit.plans.pipeline import month_filter, monthly_reports
from firstvisit.sources.documents import (
    DOCUMENT_COLUMNS,
    read_index_table,
    read_month_reports,
    write_month_index,
    write_month_reports,
)
from firstvisit.sources.events import read_events
from firstvisit.sources.storage import path_exists, shared_root
from firstvisit.spec import DEFAULT_SPEC, ReportSpec

DEFAULT_DATASET = "analytics"

# One row per committed month of a run; a row without a month closes the run.
PROGRESS_SCHEMA = "run_id string, run_key string, started_at timestamp, month string"

log = logging.getLogger(__name__)


def assemble_documents(report: DataFrame, coverage: DataFrame, generated_at: str, dataset: str,
                       spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Folds a multi-month long report into one document row per month.

    ``report`` has (month, level, session_date, channel, source_medium, users)
    with a total row per month; ``coverage`` has (month, days_available,
    partial). Arrays are sorted by their keys; ``by_channel`` follows the
    display rank, then the label. The grouping is by month, so each
    document's arrays are built in one task from an already aggregated report.
    """
    level = F.col("level")
    users = F.col("users")
    date = F.col("session_date").alias("date")
    ranked = F.struct(channel_rank("channel", spec).alias("rank"), F.col("channel"), users)
    docs = report.groupBy("month").agg(
        F.coalesce(F.max(F.when(level == "total", users)), F.lit(0)).cast("long").alias("total_users"),
        F.array_sort(F.collect_list(F.when(level == "date", F.struct(date, users)))).alias("by_date"),
        F.array_sort(F.collect_list(F.when(level == "channel", ranked))).alias("_by_channel"),
        F.array_sort(
            F.collect_list(F.when(level == "date_channel", F.struct(date, F.col("channel"), users)))
        ).alias("by_date_channel"),
        F.array_sort(
            F.collect_list(F.when(level == "detail", F.struct(date, F.col("channel"), F.col("source_medium"), users)))
        ).alias("rows"),
    )
    docs = docs.withColumn(
        "by_channel", F.transform("_by_channel", lambda x: F.struct(x["channel"].alias("channel"), x["users"].alias("users")))
    )
    source = F.concat(
        F.lit(f"{dataset}.events_"), month_start_shard("month"), F.lit(".."), month_end_shard("month")
    )
    return docs.join(coverage.select("month", "days_available", "partial"), "month").select(
        "month",
        F.lit(generated_at).alias("generated_at"),
        source.alias("source"),
        F.col("days_available").cast("long").alias("days_available"),
        "partial",
        "total_users",
        "by_date",
        "by_channel",
        "by_date_channel",
        "rows",
    )


@dataclass(frozen=True)
class PublishTarget:
    """Where a run publishes: month documents, the month index and the progress log.

    ``seed_index`` is an existing index (Parquet table or JSON document) used
    when ``out`` holds no index yet.
    """

    out: str
    seed_index: str | None = None
    seed_format: str = "parquet"

    @property
    def reports(self) -> str:
        return f"{self.out.rstrip('/')}/reports"

    @property
    def index(self) -> str:
        return f"{self.out.rstrip('/')}/index"

    @property
    def progress(self) -> str:
        return f"{self.out.rstrip('/')}/_progress"


def existing_months(spark: SparkSession, target: PublishTarget) -> list[str]:
    """The published month list, read fully into the driver before the index is replaced."""
    if path_exists(spark, target.index):
        index = read_index_table(spark, target.index)
    elif target.seed_index:
        index = read_index_table(spark, target.seed_index, target.seed_format)
    else:
        return []
    rows = index.select(F.explode("months").alias("m")).collect()
    return [r["m"] for r in rows]


def merged_months(existing: list[str], new: list[str]) -> list[str]:
    """Distinct union of month lists, newest first; merging a listed month changes nothing."""
    return sorted(set(existing) | set(new), reverse=True)


def gate(events: DataFrame, months: list[str], allow_partial: bool) -> DataFrame:
    """Completeness of the requested months, from the shard column only."""
    spark = events.sparkSession
    wanted = months_frame(spark, months)
    inventory = shard_inventory(events.where(month_filter(months)).select("shard"), wanted)
    return month_completeness(inventory, wanted, allow_partial)


def run_key(months: list[str], allow_partial: bool, dataset: str, spec: ReportSpec) -> str:
    """Identity of a run's arguments, so a restart recognises its own finished months."""
    payload = json.dumps([sorted(set(months)), bool(allow_partial), dataset, repr(spec)], ensure_ascii=False)
    return hashlib.sha1(payload.encode("utf-8")).hexdigest()


@dataclass(frozen=True)
class Run:
    """One run of a set of arguments, and the months it has committed so far."""

    run_id: str
    key: str
    started_at: datetime
    months: frozenset[str] = frozenset()

    def record(self, spark: SparkSession, target: PublishTarget, month: str | None) -> None:
        """Notes in the progress log that a month's document is committed or, with None, that the run has ended."""
        row = (self.run_id, self.key, self.started_at, month)
        spark.createDataFrame([row], PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(target.progress)


def stopped_run(spark: SparkSession, target: PublishTarget, key: str) -> Run | None:
    """The latest run with these arguments, unless it came to its end."""
    if not path_exists(spark, target.progress):
        return None
    runs = spark.read.schema(PROGRESS_SCHEMA).parquet(target.progress).where(F.col("run_key") == key).groupBy(
        "run_id", "started_at").agg(F.collect_set("month").alias("months"), F.bool_or(F.col("month").isNull()).alias("ended"))
    latest = runs.orderBy(F.col("started_at").desc()).first()
    if latest is None or latest["ended"]:
        return None
    return Run(latest["run_id"], key, latest["started_at"], frozenset(latest["months"]))


def failure_reason(verdict) -> str:
    """Why a month failed the gate, from its completeness row."""
    if not verdict["days_available"]:
        return f"{verdict['month']}: no day has arrived"
    return f"{verdict['month']}: the last day is missing, the newest one is {verdict['last_shard']}"


def publish_months(spark: SparkSession, events_path: str, months: list[str], target: PublishTarget,
                   allow_partial: bool = False, as_of: str | datetime | None = None,
                   dataset: str = DEFAULT_DATASET, spec: ReportSpec = DEFAULT_SPEC,
                   resume: bool = False) -> DataFrame:
    """Gates each month, publishes those that pass, merges them into the index, returns their documents.

    A month that fails the gate writes nothing, and the reason is logged. Each
    month is recorded once its document is written, and the index comes last.
    With ``resume``, months that a stopped run with the same arguments has
    recorded are kept; a run that ended is never resumed.
    """
    months = sorted({check_month(m) for m in months})
    as_of = as_of or datetime.now(timezone.utc)
    stamp = local_stamp(as_of, spec.time_zone)
    events = read_events(spark, events_path)
    verdicts = gate(events, months, allow_partial).collect() if months else []
    for verdict in verdicts:
        if verdict["verdict"] != "pass":
            log.warning("not published, %s", failure_reason(verdict))
    passing = sorted(r["month"] for r in verdicts if r["verdict"] == "pass")
    if not passing:
        return spark.createDataFrame([], read_month_reports(spark, target.reports).schema)
    key = run_key(months, allow_partial, dataset, spec)
    run = (stopped_run(spark, target, key) if resume else None) or Run(uuid.uuid4().hex, key, datetime.now())
    todo = [m for m in passing if m not in run.months]
    if todo:
        coverage = spark.createDataFrame(
            [(r["month"], r["days_available"], r["partial"]) for r in verdicts if r["month"] in todo],
            "month string, days_available bigint, partial boolean",
        )
        scoped = events.where(month_filter(todo))
        report = monthly_reports(scoped, months_frame(spark, todo), spec)
        shared_root(spark)
        docs = assemble_documents(report, coverage, stamp, dataset, spec).checkpoint()
        for month in todo:
            write_month_reports(docs.where(F.col("month") == month), target.reports)
            run.record(spark, target, month)
    write_month_index(spark, merged_months(existing_months(spark, target), passing), stamp, target.index)
    run.record(spark, target, None)
    return read_month_reports(spark, target.reports).where(F.col("month").isin(passing)).select(*DOCUMENT_COLUMNS)
