"""Label checks, month comparisons, arrival times, run figures and estimates on built tables with known results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from firstvisit.jobs import analytics, publishing
from firstvisit.operators import audits
from firstvisit.spec import ORGANIC, REFERRAL, SEARCH_ADS

from .helpers import event, events_frame, param, traffic

SITE = "https://www.shop.example"
SECOND = 1_000_000


def folder_of(path, **tables) -> str:
    for name, frame in tables.items():
        frame.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def visits(spark, tmp_path_factory) -> str:
    """First visits of December and January, a later visit and a session without any traffic."""

    def visit(user, date, source, medium, channel=None, number=1):
        return event(user, 10 * SECOND, sid=1, number=number, url=f"{SITE}/plans", src=source, med=medium, channel=channel, date=date)

    rows = [visit("a", "20261210", "google", "organic", ORGANIC), visit("b", "20261211", "moyo", "app"),
            visit("c", "20270105", "google", "organic"), visit("d", "20270106", "google", "organic"),
            visit("e", "20270105", "SA", "text", SEARCH_ADS), visit("f", "20270107", "sa", "text", ORGANIC, number=2),
            visit("g", "20270107", "sa", "text", "", number=3), event("h", 5, date="20270107")]
    return folder_of(tmp_path_factory.mktemp("visits"), web_events=events_frame(spark, rows + rows[4:5]))


def test_upstream_labels_beside_rule_channels(spark, visits):
    got = {tuple(r) for r in analytics.rule_label_agreement(spark, visits).collect()}
    assert got == {(SEARCH_ADS, SEARCH_ADS, 1, True), (ORGANIC, SEARCH_ADS, 1, False), ("", SEARCH_ADS, 1, False)}
    assert analytics.rule_label_agreement(spark, visits, "20270201", "20270228").isEmpty()


def test_channels_of_a_month_beside_the_month_before(spark, visits):
    got = {tuple(r) for r in analytics.month_over_month_channels(spark, visits, "2027-01").collect()}
    assert got == {(ORGANIC, 2, 1, 1), (SEARCH_ADS, 1, 0, 1), (REFERRAL, 0, 1, -1)}


def test_channel_shares_of_every_month(spark, visits):
    got = {(r.month, r.channel): (r.users, r.total_users, r.share) for r in analytics.channel_share_by_month(spark, visits).collect()}
    assert got == {("2026-12", ORGANIC): (1, 2, 0.5), ("2026-12", REFERRAL): (1, 2, 0.5),
                   ("2027-01", ORGANIC): (2, 3, 2 / 3), ("2027-01", SEARCH_ADS): (1, 3, 1 / 3)}


def test_figures_of_a_monthly_run(spark, visits):
    summary = publishing.run_summary(spark, visits, "2027-01").first()
    # Three details, three channels of a day, two days, two channels and the total.
    assert tuple(summary)[:-1] == ("2027-01", 3, "20270105", "20270107", 11, 3, 3)
    sizes = spark.read.parquet(f"{visits}/web_events.parquet").select("_metadata.file_path", "_metadata.file_size").distinct()
    assert summary.input_bytes == sizes.agg(F.sum("file_size")).first()[0]
    assert tuple(publishing.run_summary(spark, visits, "2027-02").first())[1:7] == (0, None, None, 1, 0, 0)


def test_arrival_of_every_day(spark, tmp_path):
    arrivals = [("20270101", "2027-01-09 00:00:00"), ("20270101", "2027-01-02 03:00:00"),
                ("20270103", "2027-01-06 15:00:00"), ("20270104", "2027-01-07 16:00:00")]
    log = spark.createDataFrame([(i, "web_events", *a, "done") for i, a in enumerate(arrivals)],
                                "export_id long, table_name string, shard string, exported_at string, status string")
    folder = folder_of(tmp_path, export_log=log.withColumn("exported_at", F.col("exported_at").cast("timestamp")))
    lag = analytics.shard_arrival_lag(spark, folder)
    got = lag.withColumns({c: F.col(c).cast("string") for c in ("first_exported_at", "last_exported_at")}).orderBy("shard").collect()
    # A day ends at 15:00 UTC; 72 hours later is still in time.
    assert [tuple(r) for r in got] == [("20270101", arrivals[1][1], arrivals[0][1], 2, 12.0, False),
                                       ("20270102", None, None, 0, None, None),
                                       ("20270103", arrivals[2][1], arrivals[2][1], 1, 72.0, False),
                                       ("20270104", arrivals[3][1], arrivals[3][1], 1, 73.0, True)]


def test_estimates_of_small_groups_are_exact(spark, tmp_path):
    rows = []
    for i, seconds in enumerate((10, 20, 30, 40, 50)):
        for at in (0, seconds):
            rows.append(event(f"u{i}", at * SECOND, sid=1, number=1, url=f"{SITE}/plans", src="sa", med="text"))
    rows += [event(None, i, url=f"{SITE}/help", date="20270106") for i in range(3)]
    rows += [event("u0", i, url=f"{SITE}/once/{i}", date="20270106") for i in range(387)]
    rows += [event("u1", i, name="scroll", url=f"{SITE}/scrolled", date="20270106") for i in range(50)]
    folder = folder_of(tmp_path, web_events=events_frame(spark, rows))
    assert {tuple(r) for r in analytics.approx_daily_active_users(spark, folder).collect()} == {("20270105", 5, 10), ("20270106", 2, 440)}
    assert [tuple(r) for r in analytics.approx_session_duration_quantiles(spark, folder).collect()] == [(SEARCH_ADS, 5, 30, 50)]
    # Three of 400 page views are just enough to be listed.
    assert {tuple(r) for r in analytics.approx_top_landing_pages(spark, folder).collect()} == {("/plans", 10), ("/help", 3)}


def test_copies_are_told_apart_without_shuffling_parameters(spark):
    """Rows that differ only in where a value is missing are no copies."""
    bags = [None, [], [param("a", "x")], [param("x", "a")], [param("a")], [param("a", int_value=1)], [param(None, "a")], [{"key": "a", "value": None}],
            [None], [param("a"), None], [None, param("a")]]
    clicks = [None, traffic("a"), traffic(None, "a"), traffic(None, None, "a"), traffic(), {"cross_channel_campaign": None, "manual_campaign": None}]
    rows = [event("u", 1, bag=bag, last_click=None) for bag in bags if bag is not None] + [event("u", 1, bag=[], last_click=click) for click in clicks[1:]]
    rows.append(("u", "20270105", 1, "page_view", None, None, "20270105"))
    frame = events_frame(spark, rows)
    assert audits.duplicate_rows(frame).count() == 0
    twice = audits.duplicate_rows(frame.unionAll(frame))
    assert [r["copies"] for r in twice.collect()] == [2] * len(rows)
    assert audits.event_quality(frame.unionAll(frame)).first()["repeated_rows"] == len(rows)
    plan = twice._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "event_params" in line]
