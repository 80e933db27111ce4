"""Streaming session upsert, daily first-visit counts and gate status against the batch jobs."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from firstvisit.operators.classify import classify_sessions
from firstvisit.operators.segments import segment_sessions
from firstvisit.plans.pipeline import sessions_of
from firstvisit.schema import EXPORT_LOG_SCHEMA
from firstvisit.streaming import gate, sessions

from .helpers import as_rows, event, events_frame

HOME = "https://www.shop.example/"
LOGIN = "https://www.shop.example/login"

FIRST = [
    # u1's first session starts late on the 5th and goes on after midnight (filed on the 6th).
    event("u1", 86_399_000_000, sid=1000, number=1, url=HOME, src="engine", med="cpc",
          date="20270105", shard="20270105"),
    event("u2", 90_000_000_000, sid=2000, number=1, url=LOGIN, date="20270105", shard="20270105"),
    event("u3", 91_000_000_000, sid=3000, number=1, url=HOME, src="friend", med="viral",
          date="20270105", shard="20270105"),
    event(None, 91_000_000_000, sid=3001, number=1, url=HOME, date="20270105", shard="20270105"),
]
SECOND = [
    event("u1", 86_401_000_000, sid=1000, number=1, url=HOME, src="partner", med="sns",
          date="20270106", shard="20270106"),
    event("u1", 172_900_000_000, sid=5000, number=2, url=HOME, date="20270106", shard="20270106"),
    event("u4", 172_950_000_000, sid=6000, number=1, url=HOME, date="20270106", shard="20270106"),
]


def _deliver(spark, rows, landing):
    events_frame(spark, rows).write.mode("append").partitionBy("shard").parquet(landing)


def test_session_upsert_matches_batch(spark, tmp_path):
    landing, state, ckpt = (str(tmp_path / p) for p in ("landing", "state", "ckpt"))
    for delivery in (FIRST, SECOND, FIRST[:1]):  # the last delivery repeats a shard's rows
        _deliver(spark, delivery, landing)
        sessions.run_session_upsert(spark, landing, state, ckpt)
    got = sessions.read_sessions(spark, state)
    want = sessions_of(events_frame(spark, FIRST + SECOND))
    cols = want.columns
    assert as_rows([r.asDict() for r in got.collect()], cols) == as_rows([r.asDict() for r in want.collect()], cols)


def test_daily_first_visits_match_batch(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    for delivery in (SECOND, FIRST, SECOND):
        _deliver(spark, delivery, landing)
        sessions.run_session_upsert(spark, landing, out, ckpt)
    got = {r.session_date: r.users for r in sessions.read_daily_first_visits(spark, out).collect()}
    kept = classify_sessions(segment_sessions(sessions_of(events_frame(spark, FIRST + SECOND))))
    want = {
        r.session_date: r.users
        for r in kept.where(F.col("channel") != "바이럴").groupBy("session_date")
        .agg(F.count_distinct("user_pseudo_id").alias("users")).collect()
    }
    # u1's session is dated the 5th; u2 landed on the login page; u3 came through the viral channel.
    assert want == {"20270105": 1, "20270106": 1}
    assert got == want


def test_stop_between_state_and_checkpoint_changes_nothing(spark, tmp_path, monkeypatch):
    landing, state, ckpt, compacted = (str(tmp_path / p) for p in ("landing", "state", "ckpt", "compacted"))
    _deliver(spark, SECOND, landing)
    sessions.run_session_upsert(spark, landing, state, ckpt)
    assert {r.session_date: r.users for r in sessions.read_daily_first_visits(spark, state).collect()} == {"20270106": 2}
    _deliver(spark, FIRST, landing)
    append = sessions.append_batch

    def stop_after_writing(*args):
        append(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(sessions, "append_batch", stop_after_writing)
    with pytest.raises(StreamingQueryException):
        sessions.run_session_upsert(spark, landing, state, ckpt)
    monkeypatch.undo()
    sessions.run_session_upsert(spark, landing, state, ckpt)
    sessions.compact_state(spark, state, compacted)
    for folder in (state, compacted):
        # u1's session moved to the 5th, so only u4 is left on the 6th.
        got = sessions.read_daily_first_visits(spark, folder).collect()
        assert sorted((r.session_date, r.users) for r in got) == [("20270105", 1), ("20270106", 1)]
        assert sessions.read_sessions(spark, folder).count() == 5


def test_state_grows_with_sessions_not_with_deliveries(spark, tmp_path, monkeypatch):
    landing, state, ckpt = (str(tmp_path / p) for p in ("landing", "state", "ckpt"))
    rows = lambda: spark.read.parquet(sessions.state_folder(spark, state)).count()
    for _ in range(2):
        _deliver(spark, SECOND, landing)
        sessions.run_session_upsert(spark, landing, state, ckpt)
    found = sessions.read_sessions(spark, state).count()
    assert rows() == 2 * found

    def stop(*args):
        raise RuntimeError("stopped")

    _deliver(spark, SECOND, landing)
    monkeypatch.setattr(sessions, "replace_snapshot", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        sessions.run_session_upsert(spark, landing, state, ckpt)
    monkeypatch.undo()
    assert rows() == 3 * found
    sessions.run_session_upsert(spark, landing, state, ckpt)
    assert rows() == found
    _deliver(spark, FIRST, landing)
    sessions.run_session_upsert(spark, landing, state, ckpt)
    assert {r.session_date: r.users for r in sessions.read_daily_first_visits(spark, state).collect()} == {"20270105": 1, "20270106": 1}


def test_no_state_means_no_sessions(spark, tmp_path):
    assert sessions.read_sessions(spark, str(tmp_path / "none")).count() == 0


def test_gate_status_follows_log(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    rows = [
        (1, "events_20270130", "20270130", datetime(2027, 1, 31, 3), "ok"),
        (2, "events_20270131", "20270131", datetime(2027, 2, 1, 4), "ok"),
    ]
    again = [(3, "events_20270131", "20270131", datetime(2027, 2, 3, 4), "ok")]
    for chunk in (rows[:1], rows[1:], again):
        spark.createDataFrame(chunk, EXPORT_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        gate.run_gate_status(spark, landing, out, ckpt)
    got = gate.read_gate_status(spark, out).collect()
    assert [(r.month, r.days_available, r.last_day_present, r.passed_at) for r in got] == [
        ("2027-01", 2, True, datetime(2027, 2, 1, 4))
    ]
    first = gate.publishable_batches(spark, out).collect()
    assert [(r.month, r.batch_id) for r in first] == [("2027-01", 1)]
