"""Publishing jobs: the completeness gate, monthly documents, backfills, the request queue and landing.

Every job takes a SparkSession and a folder holding the export tables; jobs
that write take ``out``, a folder of their own (a fresh one under the
cluster's shared checkpoint folder when not given), and return what they
wrote, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from firstvisit.functions.calendar import check_month, local_stamp, parse_instant, previous_month, shard_month
from firstvisit.functions.params import has_int_param, repeats_parameter
from firstvisit.jobs.report import table
from firstvisit.operators import gate as gate_ops
from firstvisit.plans.pipeline import first_visit_report as report_of
from firstvisit.plans.pipeline import month_filter
from firstvisit.plans.publish import (
    DEFAULT_DATASET,
    PublishTarget,
    existing_months,
    gate,
    merged_months,
    publish_months,
)
from firstvisit.schema import EVENT_SCHEMA
from firstvisit.sources.documents import index_rows, read_index_table, write_month_index
from firstvisit.sources.event_table import ShardEntry, newest_version, read_event_table, read_manifest, replace_shards
from firstvisit.sources.events import read_events, read_export_log, read_month_requests, scan_events
from firstvisit.sources.storage import fresh_folder, path_exists, write_partitioned
from firstvisit.spec import DEFAULT_SPEC, ReportSpec

DEFAULT_MONTH = "2027-01"
DEFAULT_AS_OF = "2027-02-02T01:17:00Z"
BACKFILL_MONTHS = ("2026-11", "2026-12", "2027-01", "2027-02")
# Published months with the instants their documents were made.
PUBLISHED = (("2026-11", "2026-12-02T01:17:00Z"), ("2026-12", "2026-12-20T00:00:00Z"),
             ("2027-01", "2027-02-02T01:17:00Z"), ("2027-02", "2027-02-20T06:12:00Z"))
# Client that requests a page every few minutes to watch the site; it holds about a tenth of all rows.
UPTIME_MONITOR = "3071962254.1689301122"
GATE_MONTHS = ("2026-11", "2026-12", "2027-01", "2027-02", "2027-03")


def _target(spark: SparkSession, data_dir: str, out: str | None, purpose: str) -> PublishTarget:
    return PublishTarget(out or fresh_folder(spark, purpose), seed_index=table(data_dir, "month_index"))


# --- the gate ---------------------------------------------------------------------


def report_periods(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Each queued request's resolved month and inclusive shard bounds; malformed months marked invalid."""
    return gate_ops.report_periods(read_month_requests(spark, table(data_dir, "month_requests")), spec)


def shard_inventory(spark: SparkSession, data_dir: str, months: tuple[str, ...] = GATE_MONTHS) -> DataFrame:
    """(month, shard) for every shard with rows in a requested month."""
    events = read_events(spark, table(data_dir, "web_events")).where(month_filter(list(months)))
    return gate_ops.shard_inventory(events.select("shard"), gate_ops.months_frame(spark, list(months)))


def month_completeness(spark: SparkSession, data_dir: str, months: tuple[str, ...] = GATE_MONTHS,
                       allow_partial: bool = False) -> DataFrame:
    """Days present, gaps, partial flag and verdict for each requested month."""
    return gate(read_events(spark, table(data_dir, "web_events")), list(months), allow_partial)


def gate_as_of(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
               months: tuple[str, ...] = ("2026-11", "2026-12", "2027-01", "2027-02")) -> DataFrame:
    """Replays the gate at a past instant from the export log, with when each month first passed.

    A shard counts once it has any export at or before ``as_of``. A month
    first passes when its last calendar day first arrives (allow_partial off).
    """
    log = read_export_log(spark, table(data_dir, "export_log"))
    wanted = gate_ops.months_frame(spark, list(months)).withColumn("last_day", gate_ops.month_end_shard("month"))
    arrived = (
        log.groupBy("shard")
        .agg(
            F.min("exported_at").alias("first_exported_at"),
            F.min(F.when(F.col("exported_at") <= F.lit(parse_instant(as_of)), F.col("exported_at"))).alias("seen_at"),
        )
        .withColumn("month", shard_month("shard"))
    )
    per_month = wanted.join(arrived, "month", "left").groupBy("month").agg(
        F.count("seen_at").alias("days_available"),
        F.max(F.when(F.col("shard") == F.col("last_day"), F.col("seen_at").isNotNull())).alias("_last_seen"),
        F.min(F.when(F.col("shard") == F.col("last_day"), F.col("first_exported_at"))).alias("first_pass_at"),
    )
    last_present = F.coalesce(F.col("_last_seen"), F.lit(False))
    verdict = F.when((F.col("days_available") > 0) & last_present, F.lit("pass")).otherwise(F.lit("fail"))
    return per_month.select(
        "month",
        F.col("days_available").cast("long").alias("days_available"),
        last_present.alias("last_day_present"),
        verdict.alias("verdict"),
        "first_pass_at",
    )


def month_preflight(spark: SparkSession, data_dir: str, months: tuple[str, ...] = GATE_MONTHS,
                    allow_partial: bool = False, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Whether each requested month can be published and, if not, the first reason why."""
    events = read_events(spark, table(data_dir, "web_events")).where(month_filter(list(months)))
    return gate_ops.preflight(events, gate_ops.months_frame(spark, list(months)), allow_partial, spec)


# --- publishing -------------------------------------------------------------------


def publish_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, allow_partial: bool = False,
                  as_of: str | datetime = DEFAULT_AS_OF, dataset: str = DEFAULT_DATASET, out: str | None = None,
                  spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Gates one month, publishes its document and merges it into the index; no row if the gate fails."""
    target = _target(spark, data_dir, out, "publish")
    return publish_months(spark, table(data_dir, "web_events"), [month], target, allow_partial, as_of, dataset, spec)


def backfill_months(spark: SparkSession, data_dir: str, months: tuple[str, ...] = BACKFILL_MONTHS,
                    allow_partial: bool = False, as_of: str | datetime = DEFAULT_AS_OF,
                    dataset: str = DEFAULT_DATASET, out: str | None = None,
                    spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Publishes many months in one pass, each exactly as its own monthly run; others stay untouched."""
    target = _target(spark, data_dir, out, "backfill")
    return publish_months(spark, table(data_dir, "web_events"), list(months), target, allow_partial, as_of,
                          dataset, spec)


def resume_backfill(spark: SparkSession, data_dir: str, months: tuple[str, ...] = BACKFILL_MONTHS,
                    allow_partial: bool = False, as_of: str | datetime = DEFAULT_AS_OF,
                    dataset: str = DEFAULT_DATASET, out: str | None = None,
                    spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Restarts a stopped backfill in ``out``: committed months are kept, the rest published, index last.

    Takes the same arguments as :func:`backfill_months`. Without ``out`` there
    is nothing to resume and the run is a whole backfill in a fresh folder.
    """
    target = _target(spark, data_dir, out, "backfill")
    return publish_months(spark, table(data_dir, "web_events"), list(months), target, allow_partial, as_of,
                          dataset, spec, resume=True)


def scheduled_publish(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF,
                      dataset: str = DEFAULT_DATASET, out: str | None = None,
                      spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Publishes the month before the run time's date in the property's zone; no row while exports lag."""
    month = previous_month(as_of, spec.time_zone)
    return publish_month(spark, data_dir, month, False, as_of, dataset, out, spec)


def refresh_published_months(spark: SparkSession, data_dir: str, published: tuple[tuple[str, str], ...] = PUBLISHED,
                             as_of: str | datetime = "2027-03-02T01:17:00Z", dataset: str = DEFAULT_DATASET,
                             out: str | None = None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Publishes those months again whose shards arrived or were re-exported after their document was made.

    ``published`` lists (month, instant its document was made); the latest
    instant of a month counts. Other months are neither computed nor written.
    Returns one row per republished month; a month without any shard keeps its
    document and has none.
    """
    made = spark.createDataFrame([(check_month(m), parse_instant(t)) for m, t in published], "month string, made timestamp")
    made = made.groupBy("month").agg(F.max("made").alias("made"))
    arrivals = read_export_log(spark, table(data_dir, "export_log")).withColumn("month", shard_month("shard"))
    changed = arrivals.join(F.broadcast(made), "month").where(F.col("exported_at") > F.col("made")).groupBy("month").agg(
        F.count_distinct("shard").alias("changed_shards")).collect()  # one row per month
    changes = spark.createDataFrame(changed, "month string, changed_shards bigint")
    target = _target(spark, data_dir, out, "refresh")
    documents = publish_months(spark, table(data_dir, "web_events"), [r["month"] for r in changed], target, True, as_of, dataset, spec)
    return documents.join(changes, "month").select("month", "changed_shards", "days_available", "partial", "total_users")


def run_month_requests(spark: SparkSession, data_dir: str, as_of: str | datetime = DEFAULT_AS_OF,
                       dataset: str = DEFAULT_DATASET, out: str | None = None,
                       spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Works through the request queue: one outcome row per request, each passing month published once.

    Invalid months are reported without running. The gate runs once over the
    distinct valid months; a (month, allow_partial) pair passes when the
    month has shards and either its last day or ``allow_partial``. Passing
    months are published in one pass and the index is written once.
    """
    requests = read_month_requests(spark, table(data_dir, "month_requests"))
    periods = gate_ops.report_periods(requests, spec).join(
        requests.select("request_id", F.coalesce(F.col("allow_partial"), F.lit(False)).alias("allow_partial")),
        "request_id",
    )
    pairs = periods.where("valid").select("month", "allow_partial").distinct().collect()
    months = sorted({r["month"] for r in pairs})
    target = _target(spark, data_dir, out, "requests")
    verdicts = {}
    if months:
        for r in gate(read_events(spark, table(data_dir, "web_events")), months, False).collect():
            verdicts[r["month"]] = (r["days_available"], r["partial"])
    outcomes = []
    for r in pairs:
        days, partial = verdicts[r["month"]]
        ok = days > 0 and (not partial or r["allow_partial"])
        outcomes.append((r["month"], r["allow_partial"], ok, days if ok else None, partial if ok else None))
    published = sorted({m for m, _, ok, _, _ in outcomes if ok})
    if published:
        publish_months(spark, table(data_dir, "web_events"), published, target, True, as_of, dataset, spec)
    decided = spark.createDataFrame(
        outcomes, "month string, allow_partial boolean, ok boolean, days_available bigint, partial boolean"
    )
    joined = periods.join(F.broadcast(decided), ["month", "allow_partial"], "left")
    outcome = (
        F.when(~F.col("valid"), F.lit("invalid"))
        .when(F.col("ok"), F.lit("published"))
        .otherwise(F.lit("failed_gate"))
    )
    return joined.select("request_id", "month", outcome.alias("outcome"), "days_available", "partial")


# --- the month index --------------------------------------------------------------


def read_month_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published month list as rows with their stored 0-based position; missing index means none."""
    return index_rows(read_index_table(spark, table(data_dir, "month_index"), "parquet"))


def merge_month_index(spark: SparkSession, data_dir: str, new_months: tuple[str, ...] = ("2027-01", "2026-12"),
                      as_of: str | datetime = DEFAULT_AS_OF, out: str | None = None,
                      spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds months to the index (distinct, newest first) and writes it as one JSON document.

    The old list is read fully into the driver before the new one is written,
    so the index may be rewritten in place; merging twice changes nothing.
    """
    target = _target(spark, data_dir, out, "index")
    months = merged_months(existing_months(spark, target), list(new_months))
    write_month_index(spark, months, local_stamp(as_of, spec.time_zone), target.index)
    return read_index_table(spark, target.index)


# --- run statistics ---------------------------------------------------------------


def run_summary(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Shards read and their range, result and detail rows, total users and bytes of the files read."""
    from firstvisit.functions.calendar import month_bounds

    start, end = month_bounds(month)
    events = scan_events(spark, table(data_dir, "web_events"), start, end)
    report = report_of(events, spec).agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_if(F.col("level") == "detail").alias("detail_rows"),
        F.coalesce(F.max(F.when(F.col("level") == "total", F.col("users"))), F.lit(0)).alias("total_users"),
    )
    # One row per shard and file; the driver lists the same files to plan a scan.
    file = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("bytes"))
    shards = events.select("shard", file.alias("file")).distinct().agg(
        F.count_distinct("shard").alias("shards"), F.min("shard").alias("first_shard"), F.max("shard").alias("last_shard"),
        F.aggregate(F.collect_set("file"), F.lit(0).cast("long"), lambda total, f: total + f["bytes"]).alias("input_bytes"),
    )
    return shards.join(report, how="inner").select(
        F.lit(month).alias("month"), "shards", "first_shard", "last_shard", "report_rows", "detail_rows", "total_users",
        "input_bytes",
    )


# --- landing and validation of exports ---------------------------------------------


def load_event_shards(spark: SparkSession, data_dir: str, as_of: str | datetime = "2027-01-20T00:00:00Z",
                      out: str | None = None) -> DataFrame:
    """Lands the export tables arrived by ``as_of`` in an event table at ``out`` and lists its shards.

    Shards already landed from the same export are skipped, re-exported ones
    are replaced, new ones are added. All changes of a run take effect at once
    (see ``sources.event_table``, which also reads the table).
    """
    out = (out or fresh_folder(spark, "landing")).rstrip("/")
    arrived = (
        read_export_log(spark, table(data_dir, "export_log"))
        .where(F.col("exported_at") <= F.lit(parse_instant(as_of)))
        .groupBy("shard")
        .agg(F.max("exported_at").alias("exported_at"), F.count(F.lit(1)).alias("exports"))
    ).collect()
    landed = read_manifest(spark, out)
    todo = {
        r["shard"]: ShardEntry(r["shard"], None, -1, r["exported_at"], r["exports"]) for r in arrived
        if r["shard"] not in landed or landed[r["shard"]].exported_at < r["exported_at"]
    }
    if todo:
        rows = read_events(spark, table(data_dir, "web_events")).where(F.col("shard").isin(list(todo)))
        landed = replace_shards(rows, out, todo)
    return spark.createDataFrame(
        [(e.shard, e.rows, e.exported_at, e.exports) for e in landed.values()],
        "shard string, rows bigint, exported_at timestamp, exports bigint",
    )


def remove_users(spark: SparkSession, data_dir: str, users: tuple[str, ...] = (UPTIME_MONITOR,),
                 out: str | None = None) -> DataFrame:
    """Removes users from the event table at ``out`` and reports what every shard lost.

    Ids match exactly; rows without a user stay. If there is no table at
    ``out`` yet, it is made from the exports without the users' rows. Later
    runs rewrite only the shards where a listed user occurs. The rows written
    are checked against the rows to keep before the table changes.
    """
    out = (out or fresh_folder(spark, "events")).rstrip("/")
    stored = newest_version(spark, out) > 0
    entries = read_manifest(spark, out)
    events = read_event_table(spark, out) if stored else read_events(spark, table(data_dir, "web_events"))
    listed = F.coalesce(F.col("user_pseudo_id").isin(list(users)), F.lit(False))
    losses = events.groupBy("shard").agg(
        F.count_if(listed).alias("removed_rows"),
        F.count_if(~listed).alias("kept_rows"),
        F.count_distinct(F.when(listed, F.col("user_pseudo_id"))).alias("removed_users"),
    ).collect()  # one row per shard
    changed = {
        r["shard"]: entries.get(r["shard"], ShardEntry(r["shard"], None, 0))._replace(rows=r["kept_rows"])
        for r in losses if r["removed_rows"] or not stored
    }
    if changed or not stored:
        replace_shards(events.where(~listed & F.col("shard").isin(list(changed))), out, changed)
    return spark.createDataFrame(losses, "shard string, removed_rows bigint, kept_rows bigint, removed_users bigint")


def quarantine_reason(spec: ReportSpec = DEFAULT_SPEC):
    """Why a raw row cannot form a session; NULL when clean.

    The first that applies of 'no_user', 'no_session_id' and
    'repeated_parameter', with which flattening would stop.
    """
    return (
        F.when(F.col("user_pseudo_id").isNull(), F.lit("no_user"))
        .when(~has_int_param("event_params", spec.session_id_key), F.lit("no_session_id"))
        .when(repeats_parameter("event_params", spec), F.lit("repeated_parameter"))
    )


def quarantine_bad_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Splits raw events into a clean table and a quarantine table with reasons, and checks the counts.

    One pass over the input writes both tables: rows are tagged with their
    reason and written partitioned by (``part``, ``shard``), so the clean
    event table is ``<out>/split/part=events`` (partitioned by shard, event
    columns only when read with the event schema) and the quarantine table
    is ``<out>/split/part=quarantine`` with ``reason``. Raises if clean plus
    quarantined rows differ from the input rows.
    """
    out = (out or fresh_folder(spark, "quarantine")).rstrip("/")
    events = read_events(spark, table(data_dir, "web_events"))
    reason = quarantine_reason()
    tagged = events.withColumns({
        "reason": reason,
        "part": F.when(reason.isNull(), F.lit("events")).otherwise(F.lit("quarantine")),
    })
    write_partitioned(tagged, f"{out}/split", "part", "shard", mode="overwrite")
    clean_dir, bad_dir = f"{out}/split/part=events", f"{out}/split/part=quarantine"
    bad_schema = StructType([*EVENT_SCHEMA.fields, StructField("reason", StringType())])
    clean_n = spark.read.schema(EVENT_SCHEMA).parquet(clean_dir).count() if path_exists(spark, clean_dir) else 0
    if path_exists(spark, bad_dir):
        quarantined = spark.read.schema(bad_schema).parquet(bad_dir)
    else:
        quarantined = spark.createDataFrame([], bad_schema)
    quarantined = quarantined.select(*EVENT_SCHEMA.fieldNames(), "reason")
    total = events.count()
    bad_n = quarantined.count()
    if clean_n + bad_n != total:
        raise RuntimeError(f"quarantine split lost rows: {clean_n} clean + {bad_n} quarantined != {total} input")
    return quarantined


# --- DuckDB statements of what the gate jobs return, over the tables as views --------------------

_GATE_MONTHS_LIST = "['2026-11', '2026-12', '2027-01', '2027-02', '2027-03']"

# Shards with rows in each requested month.
SHARD_INVENTORY_SQL = f"""WITH m AS (SELECT unnest({_GATE_MONTHS_LIST}) AS month)
SELECT DISTINCT m.month, e.shard FROM m JOIN web_events e ON substr(e.shard, 1, 6) = replace(m.month, '-', '')"""

# Days present, bounds, gaps, partial flag and verdict of each requested month, partial months failing.
MONTH_COMPLETENESS_SQL = f"""WITH m AS (
  SELECT month, strftime(last_day(strptime(month || '-01', '%Y-%m-%d')), '%Y%m%d') AS last_shard_of_month,
    day(last_day(strptime(month || '-01', '%Y-%m-%d'))) AS days_in_month
  FROM (SELECT unnest({_GATE_MONTHS_LIST}) AS month)
), inv AS ({SHARD_INVENTORY_SQL})
SELECT m.month, count(inv.shard)::BIGINT AS days_available, min(inv.shard) AS first_shard,
  max(inv.shard) AS last_shard, (any_value(m.days_in_month) - count(inv.shard))::BIGINT AS missing_days,
  NOT coalesce(bool_or(inv.shard = m.last_shard_of_month), false) AS partial,
  CASE WHEN count(inv.shard) = 0 OR NOT coalesce(bool_or(inv.shard = m.last_shard_of_month), false)
    THEN 'fail' ELSE 'pass' END AS verdict
FROM m LEFT JOIN inv USING (month) GROUP BY m.month"""

# The first reason against each month, from its newest shard and its rows that repeat a parameter of the report.
MONTH_PREFLIGHT_SQL = f"""WITH m AS (
  SELECT month, strftime(last_day(strptime(month || '-01', '%Y-%m-%d')), '%Y%m%d') AS expected_last_shard
  FROM (SELECT unnest({_GATE_MONTHS_LIST}) AS month)
), e AS (
  SELECT substr(shard, 1, 4) || '-' || substr(shard, 5, 2) AS month, max(shard) AS newest_shard,
    count(*) FILTER (user_pseudo_id IS NOT NULL AND list_bool_or([
      len(list_filter(event_params, lambda p: p.key = k)) > 1 FOR k IN ['ga_session_id', 'ga_session_number', 'page_location']])) AS n
  FROM web_events GROUP BY 1
)
SELECT month, CASE WHEN newest_shard IS NULL THEN 'no_shards' WHEN newest_shard <> expected_last_shard THEN 'last_day_missing'
    WHEN n > 0 THEN 'repeated_parameter' ELSE 'ok' END AS reason,
  expected_last_shard, newest_shard, coalesce(n, 0)::BIGINT AS repeated_param_rows
FROM m LEFT JOIN e USING (month)"""

# Each request's month (default: the month before its date in UTC+9), validity and shard bounds.
REPORT_PERIODS_SQL = """WITH r AS (
  SELECT request_id,
    CASE WHEN month IS NULL OR month = ''
      THEN strftime(date_trunc('month', timezone('UTC', requested_at) + INTERVAL 9 HOUR) - INTERVAL 1 MONTH, '%Y-%m')
      ELSE month END AS m
  FROM month_requests
), v AS (
  SELECT request_id, m, coalesce(length(m) = 7 AND regexp_full_match(m, '[0-9]{4}-(0[1-9]|1[0-2])'), false) AS valid
  FROM r
)
SELECT request_id, CASE WHEN valid THEN m END AS month, valid,
  CASE WHEN valid THEN replace(m, '-', '') || '01' END AS start_shard,
  CASE WHEN valid THEN strftime(last_day(strptime(m || '-01', '%Y-%m-%d')), '%Y%m%d') END AS end_shard
FROM v"""

# The gate replayed at 2027-02-02T01:17:00Z from the export log, with each month's first passing arrival.
GATE_AS_OF_SQL = """WITH m AS (
  SELECT month, strftime(last_day(strptime(month || '-01', '%Y-%m-%d')), '%Y%m%d') AS last_day
  FROM (SELECT unnest(['2026-11', '2026-12', '2027-01', '2027-02']) AS month)
), l AS (
  SELECT substr(shard, 1, 4) || '-' || substr(shard, 5, 2) AS month, shard, exported_at,
    exported_at <= TIMESTAMPTZ '2027-02-02 01:17:00+00' AS seen
  FROM export_log
), g AS (
  SELECT m.month,
    count(DISTINCT l.shard) FILTER (WHERE l.seen)::BIGINT AS days_available,
    coalesce(bool_or(l.shard = m.last_day AND l.seen), false) AS last_day_present,
    min(l.exported_at) FILTER (WHERE l.shard = m.last_day) AS first_pass_at
  FROM m LEFT JOIN l USING (month) GROUP BY m.month
)
SELECT month, days_available, last_day_present,
  CASE WHEN days_available = 0 OR NOT last_day_present THEN 'fail' ELSE 'pass' END AS verdict, first_pass_at
FROM g"""
