"""An event table whose shards are replaced in one step.

The rows of changed shards are written to a new folder beside the old ones.
A manifest then names, for every shard, the folder that holds its rows; it is
one small file that is added as a new version. Readers follow the newest
version, so a write that stops at any point leaves the table as it was, and a
shard that lost all its rows has none left for any reader.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstvisit.schema import EVENT_SCHEMA
from firstvisit.sources.storage import path_exists, write_partitioned

MANIFEST = "version long, shard string, folder string, rows long, exported_at timestamp, exports long"


class ShardEntry(NamedTuple):
    """A shard in the manifest: the folder with its rows, their number, and the export they came from."""

    shard: str
    folder: str | None
    rows: int
    exported_at: datetime | None = None
    exports: int | None = None


def _versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{path}/manifest")


def newest_version(spark: SparkSession, path: str) -> int:
    """Number of the newest completed version; 0 if there is no table at ``path`` yet."""
    if not path_exists(spark, f"{path}/manifest"):
        return 0
    return _versions(spark, path).agg(F.max("version")).first()[0] or 0


def read_manifest(spark: SparkSession, path: str) -> dict[str, ShardEntry]:
    """The newest version's entries by shard; none for a table that does not exist yet."""
    newest = newest_version(spark, path)
    if not newest:
        return {}
    rows = _versions(spark, path).where((F.col("version") == newest) & F.col("shard").isNotNull())
    return {row["shard"]: ShardEntry(*row) for row in rows.drop("version").collect()}


def _read_shards(spark: SparkSession, path: str, entries: list[ShardEntry]) -> DataFrame:
    files = [f"{path}/{entry.folder}/shard={entry.shard}" for entry in entries if entry.rows]
    if not files:
        return spark.createDataFrame([], EVENT_SCHEMA)
    events = spark.read.schema(EVENT_SCHEMA).option("basePath", path).parquet(*files)
    return events.select(*EVENT_SCHEMA.fieldNames())


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """All event rows of the newest version; a filter on ``shard`` prunes folders."""
    return _read_shards(spark, path, list(read_manifest(spark, path).values()))


def replace_shards(events: DataFrame, path: str, shards: dict[str, ShardEntry]) -> dict[str, ShardEntry]:
    """Makes ``events`` the rows of the given shards and leaves all other shards as they are.

    ``shards`` names every replaced shard, also those without rows now; what
    an entry says about the export is kept. An entry's ``rows`` is checked
    against the rows written, unless it is negative. Returns the new manifest.
    """
    spark = events.sparkSession
    before = read_manifest(spark, path)
    folder = f"written=run-{uuid.uuid4().hex}"
    write_partitioned(events, f"{path}/{folder}", "shard")
    found = spark.read.schema(EVENT_SCHEMA).parquet(f"{path}/{folder}").groupBy("shard").count()
    written = {row["shard"]: row["count"] for row in found.collect()}  # one row per shard
    wrong = {s: written.get(s, 0) for s, e in shards.items() if 0 <= e.rows != written.get(s, 0)}
    if wrong or not written.keys() <= shards.keys():
        raise RuntimeError(f"{path}: unexpected rows in shards {sorted(wrong) or sorted(written.keys() - shards.keys())}; nothing was changed")
    after = before | {s: e._replace(folder=folder, rows=written.get(s, 0)) for s, e in shards.items()}
    version = newest_version(spark, path) + 1
    # A row without a shard, so that a table without shards has a version too.
    rows = [(version, None, None, 0, None, None), *((version, *entry) for entry in after.values())]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(f"{path}/manifest")
    return after
