"""Gated monthly publishing, backfills, resumed backfills and the month index on the sample tables."""

from __future__ import annotations

import os

import pytest

from firstvisit.jobs import publishing, report
from firstvisit.plans import publish
from firstvisit.plans.publish import merged_months
from firstvisit.sources.documents import read_index_table

from .helpers import event, events_frame

AS_OF = "2027-02-02T01:17:00Z"


def _doc(row):
    return row.asDict(recursive=True)


def _index_months(spark, out):
    return [r["m"] for r in read_index_table(spark, f"{out}/index").selectExpr("explode(months) AS m").collect()]


def test_published_document_matches_report(spark, sf001, tmp_path):
    out = str(tmp_path / "pub")
    docs = publishing.publish_month(spark, sf001, "2027-01", as_of=AS_OF, out=out).collect()
    assert len(docs) == 1
    doc = docs[0]
    assert doc.month == "2027-01"
    assert doc.days_available == 30 and doc.partial is False
    assert doc.generated_at == "2027-02-02T10:17:00+09:00"
    assert doc.source == "analytics.events_20270101..20270131"
    rows = report.first_visit_report(spark, sf001).collect()
    total = [r.users for r in rows if r.level == "total"]
    assert doc.total_users == (total[0] if total else 0)
    assert [(d.date, d.users) for d in doc.by_date] == sorted(
        (r.session_date, r.users) for r in rows if r.level == "date"
    )
    assert [(d.date, d.channel, d.source_medium, d.users) for d in doc.rows] == sorted(
        (r.session_date, r.channel, r.source_medium, r.users) for r in rows if r.level == "detail"
    )
    ordered = report.ordered_channel_totals(spark, sf001).orderBy("position").collect()
    assert [(c.channel, c.users) for c in doc.by_channel] == [(c.channel, c.users) for c in ordered]
    assert _index_months(spark, out)[0] == "2027-01"


def test_failing_gate_writes_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "pub")
    assert publishing.publish_month(spark, sf001, "2027-02", as_of=AS_OF, out=out).count() == 0
    assert not os.path.exists(os.path.join(out, "reports"))
    assert not os.path.exists(os.path.join(out, "index"))
    partial = publishing.publish_month(spark, sf001, "2027-02", allow_partial=True, as_of=AS_OF, out=out).collect()
    assert [(d.days_available, d.partial) for d in partial] == [(26, True)]


def test_backfill_equals_monthly_runs(spark, sf001, tmp_path):
    months = ("2026-12", "2027-01")
    together = {r.month: _doc(r) for r in publishing.backfill_months(
        spark, sf001, months, as_of=AS_OF, out=str(tmp_path / "all")).collect()}
    for month in months:
        alone = publishing.publish_month(spark, sf001, month, as_of=AS_OF, out=str(tmp_path / month)).collect()
        assert together[month] == _doc(alone[0])
    index = _index_months(spark, str(tmp_path / "all"))
    assert index == sorted(set(index), reverse=True)
    assert set(months) <= set(index)


def _export(spark, folder, visitors):
    """Two complete months with one visitor each day named, as an event table."""
    rows = [event(user, 1_000_000 * sid, sid=sid, number=1, url="https://www.shop.example/", date=shard, shard=shard)
            for shard in ("20261231", "20270131") for sid, user in enumerate(visitors, start=10)]
    events_frame(spark, rows).write.parquet(f"{folder}/web_events.parquet")
    return str(folder)


@pytest.mark.parametrize(("step", "calls_before"), [
    ("write_month_reports", 0), ("write_month_reports", 1), ("write_month_index", 0), ("existing_months", 0)])
def test_resumed_backfill_equals_uninterrupted_run(spark, tmp_path, monkeypatch, step, calls_before):
    months, out = ("2026-12", "2027-01"), str(tmp_path / "stopped")
    first, again = _export(spark, tmp_path / "first", ["a"]), _export(spark, tmp_path / "again", ["a", "b"])
    # An earlier run with the same arguments ended; since then a day was exported again.
    assert [r.total_users for r in publishing.backfill_months(spark, first, months, as_of=AS_OF, out=out).collect()] == [1, 1]
    whole = publishing.backfill_months(spark, again, months, as_of=AS_OF, out=str(tmp_path / "whole"))
    calls, real = [], getattr(publish, step)

    def stop(*args):
        calls.append(step)
        if len(calls) > calls_before:
            raise KeyboardInterrupt
        return real(*args)

    monkeypatch.setattr(publish, step, stop)
    with pytest.raises(KeyboardInterrupt):
        publishing.backfill_months(spark, again, months, as_of=AS_OF, out=out)
    monkeypatch.undo()
    resumed = publishing.resume_backfill(spark, again, months, as_of=AS_OF, out=out)
    assert {r.month: _doc(r) for r in resumed.collect()} == {r.month: _doc(r) for r in whole.collect()}
    assert {r.total_users for r in resumed.collect()} == {2}
    assert _index_months(spark, out) == ["2027-01", "2026-12"]


def test_failed_gate_says_why(spark, tmp_path, caplog):
    folder = _export(spark, tmp_path, ["a"])
    assert publishing.backfill_months(spark, folder, ("2026-11",), as_of=AS_OF).count() == 0
    assert "2026-11: no day has arrived" in caplog.text


@pytest.mark.parametrize(("as_of", "month"), [("2027-01-31T14:59:59Z", "2026-12"), ("2027-01-31T15:00:00Z", "2027-01")])
def test_scheduled_month_changes_at_local_midnight(spark, tmp_path, as_of, month):
    folder = _export(spark, tmp_path, ["a"])
    assert [r.month for r in publishing.scheduled_publish(spark, folder, as_of).collect()] == [month]


def test_index_merge_is_idempotent():
    once = merged_months(["2026-11", "2026-12"], ["2027-01", "2026-12"])
    assert once == ["2027-01", "2026-12", "2026-11"]
    assert merged_months(once, ["2027-01", "2026-12"]) == once
    assert merged_months([], []) == []
