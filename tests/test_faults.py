"""Cases that small samples don't hold: odd CSV values, late-filed sessions, missing days, re-exported shards, stopped writes."""

from firstvisit.operators import analytics, forecast
from firstvisit.sources.documents import (
    CSV_SCHEMA,
    read_detail_csv,
    read_index_table,
    write_detail_csv,
    write_month_index,
)
from firstvisit.sources.storage import fresh_folder


def test_csv_keeps_every_value(spark):
    odd = [" lead", "x / cpc ", "", None, 'say "hi"', "a,b", "two\nlines", "한국어 / 검색"]
    rows = [("20270101", value, value, i) for i, value in enumerate(odd)]
    path = fresh_folder(spark, "csv")
    write_detail_csv(spark.createDataFrame(rows, CSV_SCHEMA), path)
    assert sorted(map(tuple, read_detail_csv(spark, path).collect()), key=lambda r: r[3]) == rows


def test_sessions_before_the_range_count_nowhere(spark):
    rows = [("early", "20261231"), ("a", "20270101"), ("a", "20270102"), ("b", "20270102")]
    days = spark.createDataFrame([("20270101",), ("20270102",), ("20270103",)], "session_date string")
    got = analytics.rolling_users(spark.createDataFrame(rows, "user_pseudo_id string, session_date string"), days)
    assert sorted((r["session_date"], r["users_1d"], r["users_7d"]) for r in got.collect()) == [
        ("20270101", 1, 1), ("20270102", 2, 2), ("20270103", 0, 2)]


def test_days_without_data_leave_the_history(spark):
    daily = spark.createDataFrame([("20270104", "direct", 6), ("20270118", "direct", 8)], "session_date string, channel string, users long")
    present = spark.createDataFrame([("20270104",), ("20270118",)], "shard string")
    got = {r["weekday"]: tuple(r)[2:] for r in forecast.weekday_profile(daily, "20270104", "20270118", present).collect()}
    assert got == {2: (7.0, 6, 8, 2)}


def test_newest_index_is_read_and_older_ones_stay(spark):
    path = fresh_folder(spark, "index")
    write_month_index(spark, ["2027-01"], "first", path)
    write_month_index(spark, ["2027-02", "2027-01"], "second", path)
    assert [tuple(r) for r in read_index_table(spark, path).collect()] == [(["2027-02", "2027-01"], "second")]
    assert spark.read.json(path).count() == 2
