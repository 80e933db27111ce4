"""Funnel steps, page moves, pseudonyms, replaced profiles and unusual days on built events."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from firstvisit.jobs import users
from firstvisit.operators import anomalies, behavior
from firstvisit.operators.flatten import flatten_events, identified_events
from firstvisit.operators.sharing import pseudonym, shareable
from firstvisit.sources.snapshots import read_snapshot, replace_snapshot

from .helpers import event, events_frame, param

SITE = "https://www.shop.example"


def test_steps_count_only_after_the_step_before(spark):
    def visits(user, *hits):
        return [event(user, at, name, sid=sid, number=1, url=url and SITE + url) for at, sid, name, url in hits]

    day = 24 * 3600 * 1_000_000
    rows = [*visits("all", (10, 1, "page_view", "/plans?x=1"), (11, 1, "page_view", "/join"), (12, 2, "purchase", None)),
            *visits("same instant", (10, 1, "page_view", "/plans"), (10, 1, "page_view", "/join"), (10 + day, 1, "purchase", None)),
            *visits("late", (10, 1, "page_view", "/plans"), (10 + 2 * day, 1, "page_view", "/join"), (11 + 2 * day, 1, "purchase", None)),
            *visits("wrong order", (10, 1, "page_view", "/join"), (11, 1, "page_view", "/plans"), (12, 1, "page_view", "/Join")),
            *visits("before", (9, 1, "page_view", "/plans")), *visits("not acquired", (10, 1, "page_view", "/plans"))]
    events = identified_events(flatten_events(events_frame(spark, rows + rows)))
    names = ["all", "same instant", "late", "wrong order", "before", "no hits"]
    acquired = spark.createDataFrame([(name, 10, "b" if name == "no hits" else "a") for name in names], "user_pseudo_id string, started long, channel string")
    got = {(r.channel, r.step): (r.users, r.share) for r in behavior.funnel(acquired, events, users.STEPS, days=2).collect()}
    assert got == {("a", 0): (5, 1), ("a", 1): (4, 0.8), ("a", 2): (2, 0.4), ("a", 3): (1, 0.2),
                   ("b", 0): (1, 1), ("b", 1): (0, 0), ("b", 2): (0, 0), ("b", 3): (0, 0)}


def test_moves_into_a_page_equal_moves_out_of_it(spark):
    pages = [(1, "/a?x=1"), (2, "/b"), (2, "/b"), (3, "/a#top"), (4, "/a")]
    rows = [event("u", at, sid=1, url=SITE + url) for at, url in pages] + [event("u", 5, sid=2, url="/no-host"), event("v", 1, sid=1, url=SITE)]
    events = identified_events(flatten_events(events_frame(spark, rows)))
    sessions = events.where("user_pseudo_id = 'u'").select("user_pseudo_id", "ga_session_id").distinct()
    got = {(r.from_path, r.to_path): (r.moves, r.sessions, r.share) for r in behavior.page_flow(sessions, events).collect()}
    assert got == {(None, "/a"): (1, 1, 0.5), ("/a", "/b"): (1, 1, 1 / 3), ("/b", "/a"): (1, 1, 1), ("/a", "/a"): (1, 1, 1 / 3),
                   ("/a", None): (1, 1, 1 / 3), (None, ""): (1, 1, 0.5), ("", None): (1, 1, 1)}


@pytest.mark.parametrize("key", [b"k", b"long key " * 20])
def test_pseudonyms_are_keyed_hashes(spark, key):
    ids = ["1.2", "1.2 ", "", "é", None]
    got = spark.createDataFrame([(i,) for i in ids], "id string").select("id", pseudonym(F.col("id"), key).alias("p")).collect()
    assert {r.id: r.p for r in got} == {i: i if i is None else hmac.new(key, i.encode(), hashlib.sha256).hexdigest() for i in ids}


def test_shared_events_keep_all_but_ids_and_query_strings(spark, sf001):
    with pytest.raises(ValueError):
        pseudonym(F.col("id"), b"")
    # The address and the name in it are made up for the test.
    bag = [param("page_location", f"{SITE}/a?name=kim#x"), param("Page_Location", "/b?c"), param("page_referrer"), param("page_referrer", "#x"),
           {"key": "page_location", "value": None}, param("n", int_value=3)]
    frame = events_frame(spark, [event("u", 1, bag=bag), event("u", 1, bag=[]), ("u", "20270101", 1, "x", None, None, "20270101")])
    got = [r.event_params and [(p.key, p.value and tuple(p.value)) for p in r.event_params] for r in shareable(frame, b"k").collect()]
    assert got == [[("page_location", (f"{SITE}/a", None)), ("Page_Location", ("/b?c", None)), ("page_referrer", (None, None)), ("page_referrer", ("", None)),
                    ("page_location", None), ("n", (None, 3))], [], None]
    copy, again = (users.share_events(spark, sf001, "20270101", "20270102", key="k") for _ in range(2))
    assert copy.exceptAll(again).count() == again.exceptAll(copy).count() == 0
    original = spark.read.parquet(f"{sf001}/web_events.parquet").where("shard between '20270101' and '20270102'")
    kept = ["event_date", "event_timestamp", "event_name", "session_traffic_source_last_click", "shard"]
    assert copy.columns == original.columns and copy.select(kept).exceptAll(original.select(kept)).count() == 0
    assert copy.count() == original.count() and copy.select("user_pseudo_id").distinct().count() == original.select("user_pseudo_id").distinct().count()


def test_a_replaced_table_has_only_its_new_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, str(tmp_path))
    for n in (3, 2):
        assert replace_snapshot(spark.range(n), str(tmp_path)).count() == read_snapshot(spark, str(tmp_path)).count() == n


def test_a_day_without_users_is_unusual(spark):
    days = [f"202701{day:02d}" for day in range(1, 13)]
    counts = [10, 12, 11, 10, 13, 11, 12, 10, 11, 0, 12, 25]
    rows = [("date_channel", day, "a", n) for day, n in zip(days, counts) if n] + [("date", day, None, n + 1) for day, n in zip(days, counts)]
    report = spark.createDataFrame(rows, "level string, session_date string, channel string, users long")
    got = {(r.session_date, r.channel): tuple(r)[2:] for r in anomalies.channel_anomalies(report, days[0], days[-1], window=4, threshold=3).collect()}
    assert len(got) == 24 and got["20270104", "a"] == (10, None, None, None)
    assert got["20270105", "a"] == (13, 10.5, 0.5, False) and got["20270110", "a"] == (0, 11.0, 0.5, True)
    assert {day for (day, channel), row in got.items() if row[3] and channel is None} == {"20270110", "20270112"}
