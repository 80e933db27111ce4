"""Where jobs put their files: a fresh folder under the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Files a task keeps open while it writes a partitioned table; rows of further partitions are sorted first.
OPEN_FILES = 1000


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none, a folder under the SQL warehouse is set as
    the checkpoint folder, so output never lands on one machine's local disk.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path for one run's output (created by the first write)."""
    return f"{shared_root(spark)}/firstvisit/{purpose}-{uuid.uuid4().hex}"


def write_partitioned(rows: DataFrame, path: str, *columns: str, mode: str = "errorifexists") -> None:
    """Writes ``rows`` as a Parquet table partitioned by ``columns``, without sorting them.

    A task has a file open for each of its partitions. Sorting instead would hold all rows
    of a task unpacked, many times their size in a file, and put them on disk.
    """
    conf, setting = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, str(max(OPEN_FILES, int(before))))
    try:
        rows.write.mode(mode).partitionBy(*columns).parquet(path)
    finally:
        conf.set(setting, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
