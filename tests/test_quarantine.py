"""The one-pass quarantine split against a direct count of the raw rows."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from firstvisit.jobs import publishing
from firstvisit.schema import EVENT_SCHEMA

REASONS_SQL = """SELECT
  CASE WHEN user_pseudo_id IS NULL THEN 'no_user'
       WHEN NOT coalesce(len(list_filter(event_params,
         lambda p: p.key = 'ga_session_id' AND p.value.int_value IS NOT NULL)) > 0, false) THEN 'no_session_id'
  END AS reason, count(*) AS n
FROM read_parquet('{path}') GROUP BY 1"""


def test_split_matches_raw_counts(spark, odd, tmp_path):
    out = str(tmp_path / "q")
    quarantined = publishing.quarantine_bad_events(spark, odd, out)
    assert quarantined.columns == [*EVENT_SCHEMA.fieldNames(), "reason"]
    want = dict(duckdb.connect().execute(REASONS_SQL.format(path=f"{odd}/web_events.parquet")).fetchall())
    got = {r.reason: r.n for r in quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {k: v for k, v in want.items() if k is not None}
    clean = spark.read.schema(EVENT_SCHEMA).parquet(f"{out}/split/part=events")
    assert clean.count() == want.get(None, 0)
    assert clean.where(F.col("user_pseudo_id").isNull()).count() == 0
    assert clean.select("shard").distinct().count() > 1
