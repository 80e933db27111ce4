"""Tables that a job replaces as a whole, without a moment in which readers find none.

Every write goes to a new folder, which then becomes the newest version by one
small file. Earlier versions stay until somebody removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstvisit.sources.storage import path_exists

VERSIONS = "version long, folder string"


def _newest(spark: SparkSession, path: str):
    if not path_exists(spark, f"{path}/versions"):
        return None
    return spark.read.schema(VERSIONS).parquet(f"{path}/versions").orderBy(F.desc("version")).first()


def newest_folder(spark: SparkSession, path: str) -> str | None:
    """Where the rows of the newest version are, or None if there is no version yet."""
    newest = _newest(spark, path)
    return newest and f"{path}/{newest.folder}"


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the table at ``path``."""
    folder = newest_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.parquet(folder)


def replace_snapshot(frame: DataFrame, path: str) -> DataFrame:
    """Writes ``frame`` as the newest version of the table at ``path`` and returns it, read back."""
    spark, folder = frame.sparkSession, f"rows-{uuid.uuid4().hex}"
    frame.write.parquet(f"{path}/{folder}")
    newest = _newest(spark, path)
    version = [(newest.version + 1 if newest else 1, folder)]
    spark.createDataFrame(version, VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return read_snapshot(spark, path)
