"""Intermediate tables of multi-step jobs, kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstvisit.sources.storage import fresh_folder


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """Writes ``frame`` once as a Parquet table and returns the table, so later steps don't compute it again."""
    spark = frame.sparkSession
    path = fresh_folder(spark, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores after it if ``frame`` has such a column, in capitals or not."""
    taken = {name.lower() for name in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and the name of a long column that tells all rows apart and ascends with ``doc_id``.

    That is ``doc_id`` itself where it can be. If ids are missing, repeated or no
    integers, the rows are numbered and written, so that every later read sees the
    same numbers; rows without an id come first.
    """
    if docs.schema["doc_id"].dataType.simpleString() in ("bigint", "int", "smallint", "tinyint"):
        repeated = docs.groupBy("doc_id").count().where("doc_id is null or count > 1")
        if repeated.isEmpty():
            return docs, "doc_id"
    key = free_name(docs, "row_number")
    ordered = docs.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
    return written(ordered.withColumn(key, F.monotonically_increasing_id()), "numbered"), key
