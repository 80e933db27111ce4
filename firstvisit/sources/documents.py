"""Published artefacts: month documents, the month index, CSV exports and the report archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from firstvisit.schema import DETAIL_USERS, MONTH_DOCUMENT_SCHEMA, MONTH_INDEX_SCHEMA
from firstvisit.sources.storage import path_exists

DOCUMENT_COLUMNS = [f.name for f in MONTH_DOCUMENT_SCHEMA.fields]
VERSIONED_INDEX = StructType([*MONTH_INDEX_SCHEMA.fields, StructField("version", LongType())])
DETAIL_COLUMNS = ["date", "channel", "source_medium", "users"]


def write_month_reports(docs: DataFrame, path: str) -> None:
    """Writes one compact UTF-8 JSON document per month under ``month=yyyy-MM/``.

    Dynamic partition overwrite replaces exactly the months present in
    ``docs`` and leaves every other published month in place. Each month is
    one row, so one file per month.
    """
    (
        docs.select(*DOCUMENT_COLUMNS)
        .repartition("month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("encoding", "UTF-8")
        .partitionBy("month")
        .json(path)
    )


def read_month_reports(spark: SparkSession, path: str) -> DataFrame:
    """All published month documents at ``path`` (empty when nothing was published)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], MONTH_DOCUMENT_SCHEMA)
    return spark.read.schema(MONTH_DOCUMENT_SCHEMA).json(path).select(*DOCUMENT_COLUMNS)


def read_report_archive(spark: SparkSession, path: str) -> DataFrame:
    """Previously published month documents kept as a Parquet table, one row per month."""
    return spark.read.parquet(path).select(*DOCUMENT_COLUMNS)


def read_index_table(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """The month index (months, updated_at); a missing index is an empty table."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], MONTH_INDEX_SCHEMA)
    if fmt == "json":
        versions = spark.read.schema(VERSIONED_INDEX).json(path)
        return versions.orderBy(F.col("version").desc_nulls_last()).limit(1).select("months", "updated_at")
    return spark.read.format(fmt).load(path).select("months", "updated_at")


def index_rows(index: DataFrame) -> DataFrame:
    """One row per listed month with its 0-based position; NULL or empty lists give none."""
    return index.select(F.posexplode("months").alias("position", "month")).select(
        "month", F.col("position").cast("int").alias("position")
    )


def write_month_index(spark: SparkSession, months: list[str], updated_at: str, path: str) -> DataFrame:
    """Adds the index as a new version, one compact JSON document, and returns what it wrote.

    Readers take the newest version. Earlier ones stay, so a write that stops
    half-way leaves the index as it was.
    """
    version = 1
    if path_exists(spark, path):
        version += spark.read.schema(VERSIONED_INDEX).json(path).agg(F.max("version")).first()[0] or 0
    index = spark.createDataFrame([(list(months), updated_at, version)], VERSIONED_INDEX)
    index.coalesce(1).write.mode("append").option("encoding", "UTF-8").json(path)
    return index.select("months", "updated_at")


# Column types of an exported detail CSV.
CSV_SCHEMA = DETAIL_USERS


def write_detail_csv(rows: DataFrame, path: str) -> None:
    """One UTF-8 CSV file with a header; fields holding a comma, quote or line break are quoted.

    Quotes inside a field are doubled, as spreadsheet programs expect. Spaces
    at either end are kept, and an empty string is written as ``""``, so it
    differs from a missing value. An empty input still writes the header line.
    """
    (
        rows.select(*DETAIL_COLUMNS)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_detail_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads an exported detail CSV back with its declared column types."""
    return (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "\0")  # any value that no field has, so that "" stays an empty string
        .csv(path)
    )
