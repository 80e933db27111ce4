"""Shards landed, re-exported, emptied and cleared of users; months republished; requests and run figures, on built exports."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from firstvisit.functions.params import param_value
from firstvisit.jobs import publishing, views
from firstvisit.operators.flatten import flatten_events
from firstvisit.operators.ranking import with_positions
from firstvisit.schema import EXPORT_LOG_SCHEMA, MONTH_INDEX_SCHEMA, MONTH_REQUEST_SCHEMA
from firstvisit.sources import event_table, storage
from firstvisit.spec import ReportSpec

from .helpers import event, events_frame, param

URL = "https://www.shop.example/"


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text)


def visits(users_by_shard: dict[str, list]) -> list[tuple]:
    return [event(user, 1_000_000 * sid, sid=sid, number=1, url=URL, date=shard, shard=shard)
            for shard, users in users_by_shard.items() for sid, user in enumerate(users, start=10)]


def export(spark, folder, users_by_shard, arrivals=()) -> str:
    """An event table and the log of its exports, (shard, time) each."""
    events_frame(spark, visits(users_by_shard)).write.parquet(f"{folder}/web_events.parquet")
    log = [(i, f"events_{shard}", shard, utc(at), "created") for i, (shard, at) in enumerate(arrivals)]
    spark.createDataFrame(log, EXPORT_LOG_SCHEMA).write.parquet(f"{folder}/export_log.parquet")
    return str(folder)


def stored(spark, out) -> dict:
    return {r["shard"]: r["count"] for r in event_table.read_event_table(spark, out).groupBy("shard").count().collect()}


def test_reexported_shards_are_replaced(spark, tmp_path):
    out, arrivals = str(tmp_path / "landed"), [("20270101", "2027-01-02"), ("20270102", "2027-01-03"), ("20270103", "2027-01-04")]
    first = export(spark, tmp_path / "first", {"20270101": "ab", "20270102": "ab", "20270103": "a", "20270104": "a"}, arrivals)
    got = {r.shard: (r.rows, r.exports) for r in publishing.load_event_shards(spark, first, "2027-01-03T12:00:00Z", out).collect()}
    assert got == {"20270101": (2, 1), "20270102": (2, 1)} and stored(spark, out) == {"20270101": 2, "20270102": 2}
    # The first shard comes again without rows, the second one is unchanged in the log and stays as landed.
    again = export(spark, tmp_path / "again", {"20270102": "abcd", "20270103": "abc"}, [*arrivals, ("20270101", "2027-01-05")])
    late = publishing.load_event_shards(spark, again, "2027-01-06T00:00:00Z", out).collect()
    assert {r.shard: (r.rows, r.exports, r.exported_at) for r in late} == {
        "20270101": (0, 2, utc("2027-01-05")), "20270102": (2, 1, utc("2027-01-03")), "20270103": (3, 1, utc("2027-01-04"))}
    assert stored(spark, out) == {"20270102": 2, "20270103": 3}


def test_removed_users_are_gone_and_nobody_else(spark, tmp_path):
    out = str(tmp_path / "events")
    folder = export(spark, tmp_path / "x", {"20270101": ["bot", "a", "bot", None], "20270102": ["a", ""], "20270103": ["bot"]})
    got = publishing.remove_users(spark, folder, ("bot", "bot", "nobody"), out).collect()
    assert {tuple(r) for r in got} == {("20270101", 2, 2, 1), ("20270102", 0, 2, 0), ("20270103", 1, 0, 1)}
    assert stored(spark, out) == {"20270101": 2, "20270102": 2}
    again = publishing.remove_users(spark, folder, ("bot",), out).collect()
    assert {tuple(r) for r in again} == {("20270101", 0, 2, 0), ("20270102", 0, 2, 0)}
    # Only the shard that changes is written again.
    before = event_table.read_manifest(spark, out)
    publishing.remove_users(spark, folder, ("",), out)
    after = event_table.read_manifest(spark, out)
    assert {s for s in after if after[s] != before[s]} == {"20270102"} and stored(spark, out) == {"20270101": 2, "20270102": 1}
    assert publishing.remove_users(spark, folder, (), str(tmp_path / "none")).agg(F.sum("kept_rows")).first()[0] == 7


def test_a_stopped_or_wrong_write_changes_nothing(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "events")
    folder = export(spark, tmp_path / "x", {"20270101": ["bot", "a"], "20270102": ["a"]})
    publishing.remove_users(spark, folder, (), out)
    with pytest.raises(RuntimeError, match="nothing was changed"):
        event_table.replace_shards(events_frame(spark, visits({"20270101": "abc"})), out, {"20270101": event_table.ShardEntry("20270101", None, 2)})

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(event_table, "newest_version", stop)  # read last before the new version is added
    monkeypatch.setattr(event_table, "read_manifest", lambda spark, path: {})
    with pytest.raises(KeyboardInterrupt):
        event_table.replace_shards(events_frame(spark, []), out, {"20270101": event_table.ShardEntry("20270101", None, -1)})
    monkeypatch.undo()
    assert stored(spark, out) == {"20270101": 2, "20270102": 1}
    publishing.remove_users(spark, folder, ("bot",), out)
    assert stored(spark, out) == {"20270101": 1, "20270102": 1}


def test_only_changed_months_are_published_again(spark, tmp_path):
    made = (("2026-11", "2026-12-01"), ("2026-12", "2026-12-01"), ("2026-12", "2027-01-02"), ("2027-01", "2027-01-02"), ("2027-02", "2027-01-02"))
    arrivals = [("20261130", "2026-12-01"), ("20261231", "2027-01-01"), ("20270130", "2027-01-31"), ("20270130", "2027-02-01"), ("20270228", "2027-03-01")]
    folder = export(spark, tmp_path / "x", {"20261130": "a", "20261231": "ab", "20270130": "abc"}, arrivals)
    spark.createDataFrame([(["2026-12", "2026-11"], "x")], MONTH_INDEX_SCHEMA).write.parquet(f"{folder}/month_index.parquet")
    out = str(tmp_path / "out")
    got = publishing.refresh_published_months(spark, folder, made, out=out).collect()
    assert [tuple(r) for r in got] == [("2027-01", 1, 1, True, 3)]
    assert publishing.existing_months(spark, publishing.PublishTarget(out)) == ["2027-01", "2026-12", "2026-11"]
    later = tuple((month, "2027-04-01") for month, _ in made)
    assert publishing.refresh_published_months(spark, folder, later, out=out).count() == 0


def test_requests_have_their_outcome(spark, tmp_path):
    folder = export(spark, tmp_path / "x", {"20270131": "ab", "20270201": "a"})
    at = utc("2027-02-02T01:17:00")
    requests = [(1, None, None), (2, "2027-02", None), (3, "2027-02", True), (4, "2027-13", None), (5, " 2027-01", True), (6, "2026-12", True)]
    spark.createDataFrame([(i, at, "manual", month, partial) for i, month, partial in requests], MONTH_REQUEST_SCHEMA).write.parquet(
        f"{folder}/month_requests.parquet")
    got = {r.request_id: tuple(r)[1:] for r in publishing.run_month_requests(spark, folder, out=str(tmp_path / "out")).collect()}
    assert got == {1: ("2027-01", "published", 1, False), 2: ("2027-02", "failed_gate", None, None), 3: ("2027-02", "published", 1, True),
                   4: (None, "invalid", None, None), 5: (None, "invalid", None, None), 6: ("2026-12", "failed_gate", None, None)}


def test_run_figures(spark, tmp_path):
    folder = export(spark, tmp_path / "x", {"20270101": "ab", "20270131": "ac", "20270201": "d"})
    files = sum(f.stat().st_size for f in (tmp_path / "x" / "web_events.parquet").glob("part-*.parquet"))
    row = publishing.run_summary(spark, folder).first()
    # A row for each of two days, their day, the channel, the day's channel, and the total.
    assert tuple(row)[:7] == ("2027-01", 2, "20270101", "20270131", 8, 2, 3) and 0 < row.input_bytes <= files
    assert tuple(publishing.run_summary(spark, folder, "2026-01").first()) == ("2026-01", 0, None, None, 1, 0, 0, 0)


def test_repeated_parameters_stop_the_report(spark, tmp_path):
    twice = [param("ga_session_id", int_value=1), param("ga_session_id", int_value=2), param("other", int_value=1), param("other")]
    rows = events_frame(spark, [event("a", 1, bag=twice, shard="20270131"), event(None, 1, bag=twice, shard="20270131"), event("b", 1, sid=1)])
    with pytest.raises(PySparkException, match="more than once"):
        flatten_events(rows).collect()
    assert flatten_events(rows, ReportSpec(on_duplicate="first")).where("user_pseudo_id = 'a'").first().ga_session_id == 1
    assert flatten_events(rows.where("user_pseudo_id is null")).count() == 1
    with pytest.raises(ValueError):
        param_value("event_params", "x", "int_value", on_duplicate="last")
    rows.write.parquet(f"{tmp_path}/web_events.parquet")
    bad = publishing.quarantine_bad_events(spark, str(tmp_path), str(tmp_path / "q")).collect()
    assert {(r.user_pseudo_id, r.reason) for r in bad} == {("a", "repeated_parameter"), (None, "no_user")}
    assert flatten_events(spark.read.parquet(f"{tmp_path}/q/split/part=events").selectExpr("*")).count() == 1
    got = publishing.month_preflight(spark, str(tmp_path), ("2027-01", "2027-02")).collect()
    assert {tuple(r) for r in got} == {("2027-01", "repeated_parameter", "20270131", "20270131", 1), ("2027-02", "no_shards", "20270228", None, 0)}


def test_positions_over_many_partitions(spark):
    frame = spark.range(1000).selectExpr("(id * 37) % 1000 value").repartition(7)
    got = with_positions(frame, F.col("value").desc()).collect()
    assert sorted((r.position, r.value) for r in got) == [(i + 1, 999 - i) for i in range(1000)]
    assert with_positions(frame.where("false"), F.col("value")).count() == 0


def test_month_index_positions(spark, tmp_path):
    path = f"{tmp_path}/month_index.parquet"
    assert publishing.read_month_index(spark, str(tmp_path)).count() == 0
    for months, expected in ((["2027-01", "2026-12", "2026-10"], [("2027-01", 0), ("2026-12", 1), ("2026-10", 2)]), ([], []), (None, [])):
        spark.createDataFrame([(months, "x")], MONTH_INDEX_SCHEMA).write.mode("overwrite").parquet(path)
        assert [tuple(r) for r in publishing.read_month_index(spark, str(tmp_path)).collect()] == expected


def test_pages_of_the_detail_table_follow_each_other(spark, sf001):
    whole = views.page_detail(spark, sf001, size=100_000).collect()
    pages = [row for page in (1, 2, 3) for row in views.page_detail(spark, sf001, page=page, size=7).collect()]
    assert sorted(pages) == sorted(whole)[:21] and views.page_detail(spark, sf001, page=100_000).count() == 0


def test_partitioned_writes_keep_all_rows(spark, tmp_path, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, rows = spark.conf.get(setting), spark.range(0, 1000, 1, 2).selectExpr("id", "id % 7 part")
    for files in (100, 2):  # with 2, most partitions are written after sorting the rest
        monkeypatch.setattr(storage, "OPEN_FILES", files)
        storage.write_partitioned(rows, str(tmp_path / str(files)), "part")
        assert sorted(spark.read.parquet(str(tmp_path / str(files))).collect()) == sorted(rows.collect())
        assert spark.conf.get(setting) == before
