"""Dashboard jobs over published month documents (the report archive table by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstvisit.jobs.report import table
from firstvisit.jobs.sql_text import DISPLAY_RANK_CASE
from firstvisit.operators import views
from firstvisit.sources.documents import (
    DETAIL_COLUMNS,
    index_rows,
    read_detail_csv,
    read_index_table,
    read_report_archive,
    write_detail_csv,
)
from firstvisit.sources.storage import fresh_folder
from firstvisit.spec import DEFAULT_SPEC, ReportSpec

DEFAULT_MONTH = "2026-07"
DISPLAY_CHANNELS = (
    "직접유입(Direct)", "검색광고", "브랜드검색광고(bsa)", "자연유입(Organic Search)",
    "배너광고", "추천유입(Referral)", "메세지광고", "Unassigned",
)


def _month_doc(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    return read_report_archive(spark, table(data_dir, "report_archive")).where(F.col("month") == F.lit(month))


def read_month_report(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """One published month as long report rows (level, date, channel, source_medium, users)."""
    return views.document_rows(_month_doc(spark, data_dir, month)).drop("month")


def report_kpis(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Total users, mean daily users, peak day and top channel of a published month."""
    return views.kpis(_month_doc(spark, data_dir, month))


def channel_summary(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                    spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per-channel users, share of the month total and display position."""
    return views.channel_summary(_month_doc(spark, data_dir, month), spec).drop("month")


def daily_channel_series(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                         channels: tuple[str, ...] = DISPLAY_CHANNELS) -> DataFrame:
    """Day-by-channel users of a month for the stacked chart, limited to the chosen channels."""
    return views.daily_channel_series(_month_doc(spark, data_dir, month), list(channels)).drop("month")


def page_detail(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, page: int = 1,
                size: int = 500) -> DataFrame:
    """One page of a month's detail table, busiest rows first."""
    return views.page_of_detail(_month_doc(spark, data_dir, month), page, size).drop("month")


def filter_detail(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, from_date: str = "20260710",
                  to_date: str = "20260720", channels: tuple[str, ...] = ("검색광고", "자연유입(Organic Search)"),
                  text: str = "engine") -> DataFrame:
    """A month's detail rows filtered by date range, channel set and text in source/medium."""
    return views.filter_detail(_month_doc(spark, data_dir, month), from_date, to_date, list(channels), text).drop("month")


def export_report_csv(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                      out: str | None = None) -> DataFrame:
    """Writes a month's detail rows as one UTF-8 CSV with a header and returns the file read back."""
    path = (out or fresh_folder(spark, "csv")).rstrip("/") + f"/month={month}"
    write_detail_csv(views.detail_rows(_month_doc(spark, data_dir, month)), path)
    return read_detail_csv(spark, path)


def archive_index_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in the archive or the index, flagging documents without index entry and vice versa."""
    archive = read_report_archive(spark, table(data_dir, "report_archive")).select(
        "month", F.lit(True).alias("in_archive"), "total_users", "days_available", "partial",
        F.size("rows").alias("detail_rows"), F.size("by_channel").alias("channels"),
    )
    indexed = index_rows(read_index_table(spark, table(data_dir, "month_index"), "parquet")).select(
        "month").distinct().withColumn("in_index", F.lit(True))
    both = archive.join(indexed, "month", "full_outer")
    return both.select(
        "month",
        F.coalesce("in_archive", F.lit(False)).alias("in_archive"),
        F.coalesce("in_index", F.lit(False)).alias("in_index"),
        "total_users",
        "days_available",
        "partial",
        F.col("detail_rows").cast("int").alias("detail_rows"),
        F.col("channels").cast("int").alias("channels"),
    )


def month_dashboard(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, out: str | None = None,
                    spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Refreshes every dashboard view of a published month at once and lists what it wrote.

    Writes the KPIs, channel summary, stacked daily series, all detail pages
    (500 rows each, numbered) and the CSV export under ``out``; returns one
    row per view with its row count, read back from the written files.
    """
    out = (out or fresh_folder(spark, "dashboard")).rstrip("/")
    doc = _month_doc(spark, data_dir, month)
    written = {
        "kpis": views.kpis(doc),
        "channel_summary": views.channel_summary(doc, spec),
        "daily_channel_series": views.daily_channel_series(doc, list(DISPLAY_CHANNELS)),
        "detail_pages": views.numbered_detail(doc).withColumn(
            "page", ((F.col("position") - 1) / 500).cast("int") + 1
        ),
    }
    for name, frame in written.items():
        frame.write.mode("overwrite").parquet(f"{out}/{name}")
    write_detail_csv(views.detail_rows(doc), f"{out}/csv")
    parts = [
        spark.read.parquet(f"{out}/{name}").groupBy().count().select(F.lit(name).alias("view"), F.col("count").alias("rows"))
        for name in written
    ]
    parts.append(read_detail_csv(spark, f"{out}/csv").groupBy().count().select(F.lit("csv").alias("view"), F.col("count").alias("rows")))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.select(F.lit(month).alias("month"), "view", F.col("rows").cast("long").alias("rows"))


# --- DuckDB statements of what the dashboard jobs return, over the tables as views ------------

_JULY = "(SELECT * FROM report_archive WHERE month = '2026-07')"

# The July 2026 document as long rows, one per array element plus the total.
READ_MONTH_REPORT_SQL = f"""WITH d AS {_JULY}
SELECT 'total' AS level, NULL::VARCHAR AS date, NULL::VARCHAR AS channel, NULL::VARCHAR AS source_medium,
  total_users AS users FROM d
UNION ALL SELECT 'date', e.date, NULL, NULL, e.users FROM d, unnest(d.by_date) t(e)
UNION ALL SELECT 'channel', NULL, e.channel, NULL, e.users FROM d, unnest(d.by_channel) t(e)
UNION ALL SELECT 'date_channel', e.date, e.channel, NULL, e.users FROM d, unnest(d.by_date_channel) t(e)
UNION ALL SELECT 'detail', e.date, e.channel, e.source_medium, e.users FROM d, unnest(d.rows) t(e)"""

# Headline figures of July 2026: total, mean daily users, busiest day, biggest channel.
REPORT_KPIS_SQL = f"""WITH d AS {_JULY},
days AS (SELECT e.date, e.users FROM d, unnest(d.by_date) t(e)),
chans AS (SELECT e.channel, e.users FROM d, unnest(d.by_channel) t(e))
SELECT d.month, d.total_users,
  (SELECT avg(users)::DOUBLE FROM days) AS mean_daily_users,
  (SELECT date FROM days ORDER BY users DESC, date ASC LIMIT 1) AS peak_date,
  (SELECT users FROM days ORDER BY users DESC, date ASC LIMIT 1) AS peak_users,
  (SELECT channel FROM chans ORDER BY users DESC, channel ASC LIMIT 1) AS top_channel,
  (SELECT users FROM chans ORDER BY users DESC, channel ASC LIMIT 1) AS top_channel_users
FROM d"""

# July 2026 users per day for the eight display channels, zero where a day lacks the channel.
DAILY_CHANNEL_SERIES_SQL = f"""WITH d AS {_JULY},
grid AS (
  SELECT e.date, unnest(['직접유입(Direct)', '검색광고', '브랜드검색광고(bsa)', '자연유입(Organic Search)',
                         '배너광고', '추천유입(Referral)', '메세지광고', 'Unassigned']) AS channel
  FROM d, unnest(d.by_date) t(e)
),
cells AS (SELECT e.date, e.channel, e.users FROM d, unnest(d.by_date_channel) t(e))
SELECT grid.date, grid.channel, coalesce(cells.users, 0)::BIGINT AS users
FROM grid LEFT JOIN cells ON cells.date = grid.date AND cells.channel = grid.channel"""

# The first 500 July 2026 detail rows, busiest first.
PAGE_DETAIL_SQL = f"""WITH d AS {_JULY},
r AS (
  SELECT row_number() OVER (ORDER BY e.users DESC, e.date, e.channel, e.source_medium)::INTEGER AS position,
    e.date, e.channel, e.source_medium, e.users
  FROM d, unnest(d.rows) t(e)
)
SELECT * FROM r WHERE position BETWEEN 1 AND 500"""

# July 10-20 2026 detail rows of the search and organic channels whose source/medium mentions 'engine'.
FILTER_DETAIL_SQL = f"""WITH d AS {_JULY}
SELECT e.date, e.channel, e.source_medium, e.users FROM d, unnest(d.rows) t(e)
WHERE e.date BETWEEN '20260710' AND '20260720' AND e.channel IN ('검색광고', '자연유입(Organic Search)')
  AND contains(lower(e.source_medium), 'engine')"""

# Months in the archive or the index, with where each appears and its document's sizes.
ARCHIVE_INDEX_CHECK_SQL = """WITH idx AS (SELECT DISTINCT unnest(months) AS month FROM month_index),
allm AS (SELECT month FROM report_archive UNION SELECT month FROM idx)
SELECT allm.month, a.month IS NOT NULL AS in_archive, i.month IS NOT NULL AS in_index,
  a.total_users, a.days_available, a.partial, len(a.rows)::INTEGER AS detail_rows,
  len(a.by_channel)::INTEGER AS channels
FROM allm LEFT JOIN report_archive a ON a.month = allm.month LEFT JOIN idx i ON i.month = allm.month"""

# July 2026 channel users with their share of the month total and display position.
CHANNEL_SUMMARY_SQL = f"""WITH d AS {_JULY},
c AS (SELECT e.channel, e.users, d.total_users FROM d, unnest(d.by_channel) t(e))
SELECT channel, users, CASE WHEN total_users = 0 THEN NULL ELSE users / total_users END::DOUBLE AS share,
  row_number() OVER (ORDER BY ({DISPLAY_RANK_CASE}), channel)::INTEGER AS position
FROM c"""
