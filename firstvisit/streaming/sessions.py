"""Incremental sessions and daily first-visit counts over a stream of event files.

Each micro-batch of events is reduced to partial sessions with the same
mergeable min/max aggregates the batch report uses, and these are appended to a
state table. Readers merge the parts of a session by (user, session id). When
most rows are such parts, a run ends by writing the merged sessions as a new
table beside the old one, which then takes its place in one step. A stop at any
moment loses nothing, and because every aggregate is a min or a max, a
re-delivered shard or a batch replayed after a restart changes no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstvisit.operators.classify import classify_sessions
from firstvisit.operators.flatten import flatten_events, identified_events
from firstvisit.operators.segments import segment_sessions
from firstvisit.operators.sessions import SESSION_KEY, finish_sessions, session_aggregates
from firstvisit.schema import EVENT_SCHEMA
from firstvisit.sources.snapshots import newest_folder, replace_snapshot
from firstvisit.sources.storage import path_exists
from firstvisit.spec import DEFAULT_SPEC, ReportSpec

# A run ends by merging the state once it holds more rows for a session than this on average.
MAX_PARTS = 2


def _merged(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}_merged"


def state_folder(spark: SparkSession, state_dir: str) -> str:
    """Where the state's rows are: the newest merged table, or ``state_dir`` itself before the first merge."""
    return newest_folder(spark, _merged(state_dir)) or state_dir


def partial_sessions(events: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Session-state rows of one batch of raw events, still holding the ordered structs."""
    identified = identified_events(flatten_events(events, spec))
    return identified.groupBy(*SESSION_KEY).agg(*session_aggregates(spec))


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """One state row per session: the min/max of its parts' mins and maxes. No state yet means no rows."""
    schema = partial_sessions(spark.createDataFrame([], EVENT_SCHEMA)).schema
    folder = state_folder(spark, state_dir)
    parts = spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)
    return parts.groupBy(*SESSION_KEY).agg(
        F.min("session_date").alias("session_date"),
        F.max("session_number").alias("session_number"),
        F.max("last_traffic").alias("last_traffic"),
        F.min("first_view").alias("first_view"),
    )


def merge_parts(spark: SparkSession, state_dir: str) -> None:
    """Replaces the state by one row per session if it holds more than ``MAX_PARTS`` on average.

    The table so grows with the sessions, not with the deliveries, and is
    rewritten only after it has doubled. No stream may write to the state meanwhile.
    """
    folder = state_folder(spark, state_dir)
    if path_exists(spark, folder):
        rows, found = spark.read.parquet(folder).agg(F.count(F.lit(1)), F.approx_count_distinct(F.xxhash64(*SESSION_KEY))).first()
        if rows > MAX_PARTS * found:
            replace_snapshot(read_state(spark, state_dir), _merged(state_dir))


def compact_state(spark: SparkSession, state_dir: str, new_dir: str) -> None:
    """Writes the merged state to ``new_dir``, which must not exist yet.

    Run it between two runs of the stream, which then goes on with ``new_dir``
    and its old checkpoint. ``state_dir`` stays as it is.
    """
    read_state(spark, state_dir).write.parquet(new_dir)


def read_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained sessions table with the batch job's columns."""
    return finish_sessions(read_state(spark, state_dir))


def read_daily_first_visits(spark: SparkSession, state_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Exact first-visit users per session date, as the report's date level counts them: session_date, users."""
    counted = classify_sessions(segment_sessions(read_sessions(spark, state_dir), spec), spec)
    return counted.groupBy("session_date").agg(F.count_distinct("user_pseudo_id").cast("long").alias("users"))


def events_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Event files landing in ``landing_dir`` (partitioned by shard) as a stream."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def append_batch(batch: DataFrame, state_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> None:
    """Adds the partial sessions of one batch of events to the state table."""
    partial_sessions(batch, spec).write.mode("append").parquet(state_folder(batch.sparkSession, state_dir))


def run_session_upsert(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None, spec: ReportSpec = DEFAULT_SPEC) -> None:
    """Processes every event file not yet seen into the sessions state, merges it if need be, then stops.

    The stream's checkpoint records which files were committed, so a stopped
    run resumes from the last committed batch.
    """
    query = (
        events_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(lambda batch, _: append_batch(batch, state_dir, spec))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    merge_parts(spark, state_dir)
