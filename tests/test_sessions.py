"""Sessions, the first-visit segment, channels and the five report levels on hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from firstvisit.operators.flatten import flatten_events, identified_events
from firstvisit.operators.report import ensure_total, order_report, report_level, users_by_levels
from firstvisit.operators.sessions import sessionize
from firstvisit.plans.pipeline import classified_of, first_visit_report, sessions_of

from .helpers import as_rows, event, events_frame

HOME = "https://www.shop.example/"
PLANS = "https://www.shop.example/plans?x=1"
LOGIN = "https://www.shop.example/login"


def test_session_tuple_and_landing(spark):
    rows = [
        # Session 10: traffic changes inside the session; the latest set tuple wins whole.
        event("a", 100, "session_start", sid=10, number=1, src="engine", med="cpc"),
        event("a", 100, "page_view", sid=10, number=1, url=PLANS, src="engine", med="cpc"),
        event("a", 200, "scroll", sid=10, number=1, url=HOME, src="partner", med=None),
        event("a", 300, "page_view", sid=10, number=2, url=HOME, last_click=None),
        # Repeated row: changes nothing.
        event("a", 300, "page_view", sid=10, number=2, url=HOME, last_click=None),
        # Session 11 crosses midnight: the earliest event date is its date.
        event("a", 5000, "page_view", sid=11, number=3, url=HOME, date="20270106"),
        event("a", 4000, "user_engagement", sid=11, number=3, date="20270105"),
        # No session id or no user: not part of any session.
        event("a", 6000, "page_view", number=1, url=HOME),
        event(None, 6000, "page_view", sid=12, number=1, url=HOME),
        # The empty string is a valid user.
        event("", 7000, "page_view", sid=13, number=1, url=LOGIN),
    ]
    sessions = sessions_of(events_frame(spark, rows)).collect()
    got = {(r.user_pseudo_id, r.ga_session_id): r for r in sessions}
    assert set(got) == {("a", 10), ("a", 11), ("", 13)}
    s10 = got[("a", 10)]
    assert (s10.session_date, s10.session_number, s10.source, s10.medium, s10.landing_url) == (
        "20270105", 2, "partner", None, PLANS)
    assert got[("a", 11)].session_date == "20270105"
    assert got[("a", 11)].landing_url == HOME
    assert got[("", 13)].landing_url == LOGIN


def test_equal_timestamps_break_ties_by_value(spark):
    rows = [
        event("b", 100, "page_view", sid=1, number=1, url=PLANS, src="a", med="x"),
        event("b", 100, "page_view", sid=1, number=1, url=HOME, src="b", med="x"),
    ]
    s = sessions_of(events_frame(spark, rows)).first()
    assert s.landing_url == HOME  # smallest URL at the earliest time
    assert s.source == "b"  # greatest tuple at the latest time


def test_segment_channels_and_levels(spark):
    rows = [
        event("u1", 1, sid=1, number=1, url=PLANS, src="engine", med="cpc"),
        event("u2", 2, sid=2, number=1, url=PLANS, last_click=None),  # defaults to (direct) / (none)
        event("u3", 3, sid=3, number=1, url=LOGIN, src="engine", med="cpc"),  # login landing: dropped
        event("u4", 4, sid=4, number=2, url=PLANS, src="engine", med="cpc"),  # not a first visit
        event("u5", 5, sid=5, number=1, url=PLANS, src="x", med="viral"),  # viral: dropped
        event("u6", 6, sid=6, number=1, url=PLANS, src="engine", med="cpc", channel=""),  # '' label wins
        event("u1", 7, sid=7, number=1, url=PLANS, src="engine", med="cpc", date="20270106"),
    ]
    events = events_frame(spark, rows)
    classified = classified_of(events).collect()
    assert sorted((r.user_pseudo_id, r.source_medium, r.channel) for r in classified) == [
        ("u1", "engine / cpc", "검색광고"),
        ("u1", "engine / cpc", "검색광고"),
        ("u2", "(direct) / (none)", "직접유입(Direct)"),
        ("u6", "engine / cpc", ""),
    ]
    report = first_visit_report(events)
    total = report_level(report, "total").first()
    assert total.users == 3
    by_channel = {r.channel: r.users for r in report_level(report, "channel").collect()}
    assert by_channel == {"검색광고": 1, "직접유입(Direct)": 1, "": 1}
    by_date = {r.date: r.users for r in report_level(report, "date").collect()}
    assert by_date == {"20270105": 3, "20270106": 1}
    levels = {r.level for r in report.collect()}
    assert levels == {"detail", "date_channel", "date", "channel", "total"}


def test_levels_count_users_not_sums(spark):
    df = spark.createDataFrame(
        [("u", "d1", "c1", "s1"), ("u", "d2", "c1", "s1"), ("v", "d1", "c2", "s2")],
        "user_pseudo_id string, session_date string, channel string, source_medium string",
    )
    report = users_by_levels(df)
    got = as_rows(report.collect(), ["level", "session_date", "channel", "source_medium", "users"])
    assert ("total", None, None, None, 2) in got
    assert ("channel", None, "c1", None, 1) in got  # one user on two days
    assert sum(1 for g in got if g[0] == "detail") == 3


def test_empty_input_still_has_zero_total(spark):
    df = spark.createDataFrame([], "user_pseudo_id string, session_date string, channel string, "
                                   "source_medium string")
    rows = ensure_total(users_by_levels(df)).collect()
    assert [(r.level, r.users) for r in rows] == [("total", 0)]


def test_order_report_positions(spark):
    df = spark.createDataFrame(
        [("u", "d1", "c1", "s1"), ("v", "d2", "c2", "s2")],
        "user_pseudo_id string, session_date string, channel string, source_medium string",
    )
    ordered = order_report(ensure_total(users_by_levels(df))).orderBy("position").collect()
    assert [r.level for r in ordered][:2] == ["channel", "channel"]
    assert ordered[-1].level == "total"
    assert [r.position for r in ordered] == list(range(1, len(ordered) + 1))


def test_sessionize_matches_window_first_last(spark):
    rows = [event("w", t, "page_view" if t % 2 else "scroll", sid=1, number=1, url=f"https://h/p{t}",
                  src=f"s{t % 3}", med="m") for t in range(1, 30)]
    flat = identified_events(flatten_events(events_frame(spark, rows)))
    s = sessionize(flat).first()
    views = flat.where(F.col("event_name") == "page_view").orderBy("event_timestamp").first()
    last = flat.orderBy(F.col("event_timestamp").desc()).first()
    assert s.landing_url == views.page_location
    assert s.source == last.source


def test_five_levels_of_built_sessions(spark):
    rows = [("a", "d1", "x", "s"), ("a", "d1", "x", "t"), ("a", "d2", "y", "s"), ("b", "d1", "x", "s"), ("b", "d1", "x", "s")]
    frame = spark.createDataFrame(rows, "user_pseudo_id string, session_date string, channel string, source_medium string")
    assert {tuple(r) for r in users_by_levels(frame).collect()} == {
        ("detail", "d1", "x", "s", 2), ("detail", "d1", "x", "t", 1), ("detail", "d2", "y", "s", 1),
        ("date_channel", "d1", "x", None, 2), ("date_channel", "d2", "y", None, 1),
        ("date", "d1", None, None, 2), ("date", "d2", None, None, 1),
        ("channel", None, "x", None, 2), ("channel", None, "y", None, 1), ("total", None, None, None, 2)}
