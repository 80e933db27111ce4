"""Column functions: parameter access, landing paths, exclusions, channel rules and ranks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from firstvisit.functions.calendar import check_month, local_stamp, month_bounds, previous_month
from firstvisit.functions.channels import channel_rank, resolve_channel, rule_channel
from firstvisit.functions.params import has_repeated_key, key_count, param_value
from firstvisit.functions.urls import is_excluded_landing, landing_path
from firstvisit.spec import UNRANKED

from .helpers import event, events_frame, param


def test_param_value_typed_slots(spark):
    rows = [
        event("u", 1, bag=[param("ga_session_id", int_value=7), param("page_location", string_value="https://a/x")]),
        event("u", 2, bag=[param("ga_session_id", string_value="7")]),
        event("u", 3, bag=None),
        event("u", 4, bag=[]),
        event("u", 5, bag=[param("engagement_time_msec", int_value=1), param("engagement_time_msec", int_value=2),
                          param("ga_session_id", int_value=9)]),
    ]
    df = events_frame(spark, rows).withColumn("event_params", F.expr("CASE WHEN event_timestamp = 3 THEN NULL "
                                                                     "ELSE event_params END"))
    got = df.select(
        "event_timestamp",
        param_value("event_params", "ga_session_id", "int_value").alias("sid"),
        param_value("event_params", "page_location", "string_value").alias("url"),
        key_count("event_params", "engagement_time_msec").alias("n"),
        has_repeated_key("event_params").alias("rep"),
    ).orderBy("event_timestamp").collect()
    assert [(r.sid, r.url, r.n, r.rep) for r in got] == [
        (7, "https://a/x", 0, False),
        (None, None, 0, False),  # the id sits in the text slot: not an integer id
        (None, None, 0, False),
        (None, None, 0, False),
        (9, None, 2, True),
    ]


@pytest.mark.parametrize(
    "url,path",
    [
        ("https://www.shop.example/plans?x=1#top", "/plans?x=1"),
        ("http://www.shop.example:8080/a/b", "/a/b"),
        ("HTTPS://www.shop.example/a", ""),  # upper-case scheme does not match
        ("https://www.shop.example", ""),  # host with no path
        ("/login", ""),  # bare path, no host
        ("https://www.shop.example/%EC%9A%94%EA%B8%88", "/%EC%9A%94%EA%B8%88"),  # no decoding
        ("https://www.shop.example/요금제?q=1", "/요금제?q=1"),
        (None, ""),
    ],
)
def test_landing_path(spark, url, path):
    got = spark.createDataFrame([(url,)], "u string").select(landing_path("u").alias("p")).first().p
    assert got == path


@pytest.mark.parametrize(
    "path,excluded",
    [
        ("/login", True),
        ("/login?next=/my", False),  # exact pages match the whole path plus query
        ("/my/main", True),
        ("/my/orders", True),  # prefix /my/
        ("/my", False),
        ("/api/login/easy", True),
        ("/Login", False),  # case-sensitive
        ("", False),
        ("/plans", False),
    ],
)
def test_excluded_landing(spark, path, excluded):
    got = spark.createDataFrame([(path,)], "p string").select(is_excluded_landing("p").alias("x")).first().x
    assert got is excluded


@pytest.mark.parametrize(
    "source,medium,channel",
    [
        ("(direct)", "(none)", "직접유입(Direct)"),
        ("(DIRECT)", "(none)", "Unassigned"),  # the direct rule is exact-case
        ("BSA", "mobile", "브랜드검색광고(bsa)"),
        ("engine", "CPC", "검색광고"),
        ("engine", "cpc ", "Unassigned"),  # whole-string match: trailing space stays unmatched
        ("m.search.naver", "referral", "자연유입(Organic Search)"),  # earlier rule wins
        ("x", "kakao_message", "메세지광고"),
        ("criteo", "x", "배너광고"),
        ("blog.example", "blog", "추천유입(Referral)"),
        ("viral", "x", "추천유입(Referral)"),  # source viral is a referral source
        ("x", "viral", "바이럴"),
        ("", "", "Unassigned"),
    ],
)
def test_rule_channel(spark, source, medium, channel):
    df = spark.createDataFrame([(source, medium)], "s string, m string")
    assert df.select(rule_channel("s", "m").alias("c")).first().c == channel


def test_upstream_label_wins_even_empty(spark):
    df = spark.createDataFrame([("", "engine", "cpc"), (None, "engine", "cpc"), ("Other", "x", "y")],
                               "up string, s string, m string")
    got = [r.c for r in df.select(resolve_channel("up", rule_channel("s", "m")).alias("c")).collect()]
    assert got == ["", "검색광고", "Other"]


def test_channel_rank(spark):
    df = spark.createDataFrame([("직접유입(Direct)",), ("검색광고",), ("브랜드검색광고(bsa)",), ("Unassigned",),
                                ("바이럴(Viral)",), ("",)], "c string")
    got = [r.r for r in df.select(channel_rank("c").alias("r")).collect()]
    assert got == [0, 1, 2, 7, UNRANKED, UNRANKED]


def test_calendar_helpers():
    assert month_bounds("2024-02") == ("20240201", "20240229")
    assert month_bounds("2027-02") == ("20270201", "20270228")
    assert previous_month("2027-01-31T15:00:00Z", "Asia/Seoul") == "2027-01"  # 2027-02-01 00:00 in UTC+9
    assert previous_month("2027-01-31T14:59:59Z", "Asia/Seoul") == "2026-12"
    assert local_stamp("2027-02-02T01:17:00Z", "Asia/Seoul") == "2027-02-02T10:17:00+09:00"
    for bad in ["2027-1", "202701", "2027-13", " 2027-01", ""]:
        with pytest.raises(ValueError):
            check_month(bad)
