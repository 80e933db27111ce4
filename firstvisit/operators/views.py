"""Views of published month documents: long rows, KPIs, channel summary, series, pages and filters.

They read the documents (one small row per month), never raw events, so a
dashboard refresh costs nothing compared with the report itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firstvisit.functions.channels import channel_rank
from firstvisit.operators.ranking import with_positions
from firstvisit.sources.documents import DETAIL_COLUMNS
from firstvisit.spec import DEFAULT_SPEC, ReportSpec


def _null_str():
    return F.lit(None).cast("string")


def document_rows(docs: DataFrame) -> DataFrame:
    """Documents back into long report rows: (month, level, date, channel, source_medium, users)."""
    total = docs.select("month", F.lit("total").alias("level"), _null_str().alias("date"), _null_str().alias("channel"),
                        _null_str().alias("source_medium"), F.col("total_users").alias("users"))
    by_date = docs.select("month", F.inline("by_date")).select(
        "month", F.lit("date").alias("level"), "date", _null_str().alias("channel"), _null_str().alias("source_medium"), "users"
    )
    by_channel = docs.select("month", F.inline("by_channel")).select(
        "month", F.lit("channel").alias("level"), _null_str().alias("date"), "channel", _null_str().alias("source_medium"), "users"
    )
    by_date_channel = docs.select("month", F.inline("by_date_channel")).select(
        "month", F.lit("date_channel").alias("level"), "date", "channel", _null_str().alias("source_medium"), "users"
    )
    detail = detail_rows(docs).select("month", F.lit("detail").alias("level"), "date", "channel", "source_medium", "users")
    return total.unionByName(by_date).unionByName(by_channel).unionByName(by_date_channel).unionByName(detail)


def detail_rows(docs: DataFrame) -> DataFrame:
    """The detail table of each document: (month, date, channel, source_medium, users)."""
    return docs.select("month", F.inline("rows"))


def kpis(docs: DataFrame) -> DataFrame:
    """Total users, mean daily users, peak day and top channel per document, as stored.

    Peak day ties take the earliest date; top channel ties take the smallest
    label. Both come from ordered struct maxima inside array aggregates.
    """
    peak = F.array_max(F.transform("by_date", lambda x: F.struct(x["users"].alias("u"), (-F.unix_date(F.to_date(x["date"], "yyyyMMdd"))).alias("d"), x["date"].alias("date"))))
    top = F.array_sort(
        F.transform("by_channel", lambda x: F.struct((-x["users"]).alias("nu"), x["channel"].alias("channel"), x["users"].alias("users")))
    )
    mean = F.aggregate("by_date", F.lit(0.0), lambda acc, x: acc + x["users"].cast("double"))
    n = F.size("by_date")
    return docs.select(
        "month",
        "total_users",
        F.when(n > 0, mean / n).alias("mean_daily_users"),
        peak["date"].alias("peak_date"),
        peak["u"].alias("peak_users"),
        F.get(top, 0)["channel"].alias("top_channel"),
        F.get(top, 0)["users"].alias("top_channel_users"),
    )


def channel_summary(docs: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per-channel users with share of the month total and display position."""
    rows = docs.select("month", "total_users", F.inline("by_channel"))
    w = Window.partitionBy("month").orderBy(channel_rank("channel", spec), F.col("channel"))
    return rows.select(
        "month",
        "channel",
        "users",
        F.when(F.col("total_users") != 0, F.col("users") / F.col("total_users")).cast("double").alias("share"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def daily_channel_series(docs: DataFrame, channels: list[str]) -> DataFrame:
    """(date, channel, users) for every date of the month and every chosen channel, 0 when absent."""
    chosen = F.array(*[F.lit(c) for c in channels]) if channels else F.array().cast("array<string>")
    grid = docs.select("month", F.inline("by_date")).select("month", "date", F.explode(chosen).alias("channel"))
    cells = docs.select("month", F.inline("by_date_channel"))
    return grid.join(cells, ["month", "date", "channel"], "left").select(
        "month", "date", "channel", F.coalesce("users", F.lit(0)).cast("long").alias("users")
    )


def busiest_first() -> list[Column]:
    """Order of the detail table: by users descending, then date, channel, source_medium."""
    return [F.col("users").desc(), F.col("date"), F.col("channel"), F.col("source_medium")]


def numbered_detail(doc: DataFrame) -> DataFrame:
    """A month's whole detail table with positions, busiest rows first."""
    return with_positions(detail_rows(doc), *busiest_first()).select("month", "position", *DETAIL_COLUMNS)


def page_of_detail(doc: DataFrame, page: int = 1, size: int = 500) -> DataFrame:
    """One page of a month's detail table in the order of :func:`numbered_detail`; only its rows are numbered."""
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    rows = detail_rows(doc).orderBy(*busiest_first()).offset((page - 1) * size).limit(size)
    place = F.row_number().over(Window.partitionBy("month").orderBy(*busiest_first()))
    return rows.select("month", (place + (page - 1) * size).cast("int").alias("position"), *DETAIL_COLUMNS)


def filter_detail(docs: DataFrame, from_date: str | None, to_date: str | None, channels: list[str],
                  text: str) -> DataFrame:
    """Detail rows with date in an inclusive range, channel in a set (empty: all), text in source/medium."""
    rows = detail_rows(docs)
    if from_date:
        rows = rows.where(F.col("date") >= F.lit(from_date))
    if to_date:
        rows = rows.where(F.col("date") <= F.lit(to_date))
    if channels:
        rows = rows.where(F.col("channel").isin(list(channels)))
    if text:
        rows = rows.where(F.lower(F.col("source_medium")).contains(text.lower()))
    return rows
