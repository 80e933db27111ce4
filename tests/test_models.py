"""Markov attribution, the label model and the forecast against brute-force versions on built rows."""

from __future__ import annotations

from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from firstvisit.jobs import modeling
from firstvisit.operators import attribution, forecast, labels

SESSION_SCHEMA = "user_pseudo_id string, ga_session_id long, session_number long, channel string, converted boolean"


# --- Markov attribution ---------------------------------------------------------------------


def _journeys(sessions):
    """Brute force: split each user's ordered sessions into journeys closed by conversions."""
    by_user = {}
    for user, sid, number, channel, converted in sessions:
        by_user.setdefault(user, []).append((sid, -1 if number is None else number, channel, converted))
    journeys = []
    for rows in by_user.values():
        current = []
        for _, _, channel, converted in sorted(rows, key=lambda r: (r[0], r[1])):
            current.append(channel)
            if converted:
                journeys.append((current, True))
                current = []
        if current:
            journeys.append((current, False))
    return journeys


def _conversion_probability(journeys, removed=None):
    """Exact absorption probability by Gauss-Jordan elimination over fractions."""
    counts = {}
    for path, converted in journeys:
        states = [attribution.START] + path + [attribution.CONVERSION if converted else attribution.NULL]
        for a, b in zip(states, states[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    transient = sorted({a for a, _ in counts} - {removed})
    idx = {s: i for i, s in enumerate(transient)}
    n = len(transient)
    totals = {}
    for (a, _), c in counts.items():
        totals[a] = totals.get(a, 0) + c
    rows = [[Fraction(int(i == j)) for j in range(n)] + [Fraction(0)] for i in range(n)]
    for (a, b), c in counts.items():
        if a not in idx:
            continue
        p = Fraction(c, totals[a])
        if b == attribution.CONVERSION:
            rows[idx[a]][n] += p
        elif b in idx:
            rows[idx[a]][idx[b]] -= p
    for col in range(n):
        pivot = next(r for r in range(col, n) if rows[r][col] != 0)
        rows[col], rows[pivot] = rows[pivot], rows[col]
        lead = rows[col][col]
        rows[col] = [v / lead for v in rows[col]]
        for r in range(n):
            if r != col and rows[r][col] != 0:
                factor = rows[r][col]
                rows[r] = [v - factor * w for v, w in zip(rows[r], rows[col])]
    return rows[idx[attribution.START]][n]


SESSIONS = [
    # u1: search, then banner converts; a later direct session ends without one.
    ("u1", 100, 1, "search", False), ("u1", 200, 2, "banner", True), ("u1", 300, 3, "direct", False),
    # u2: two conversions in a row, each closing its own journey.
    ("u2", 100, 1, "direct", True), ("u2", 150, 2, "direct", True),
    # u3: a single session without conversion; u4 missing session numbers.
    ("u3", 100, 1, "banner", False),
    ("u4", 50, None, "search", False), ("u4", 60, None, "search", True),
    # u5: revisits the same channel, then converts through search.
    ("u5", 10, 1, "banner", False), ("u5", 20, 2, "banner", False), ("u5", 30, 3, "search", True),
    # The empty string is a user too.
    ("", 5, 1, "direct", False),
]


def _steps(sessions, bucket_seconds=attribution.BUCKET_SECONDS):
    started = sessions.withColumn("started", F.col("ga_session_id") * 1_000_000)
    return attribution.journey_steps(attribution.numbered_journeys(started, bucket_seconds))


@pytest.mark.parametrize("bucket_seconds", [1, 25, 3600])
def test_touches_match_brute_force(spark, bucket_seconds):
    sessions = spark.createDataFrame(SESSIONS, SESSION_SCHEMA).withColumn("started", F.col("ga_session_id") * 1_000_000)
    values = spark.createDataFrame([("u1", 200, 10), ("u1", 100, 5), ("u2", 100, 3), ("u5", 30, None)],
                                   "user_pseudo_id string, ga_session_id long, value long")
    got = attribution.touch_credits(attribution.numbered_journeys(sessions, bucket_seconds), values).collect()
    # u1: search to banner, 10; u2: direct twice, 3 and nothing; u4: search; u5: banner to search.
    assert {tuple(r) for r in got} == {("search", 2, 2, 10, 0), ("banner", 1, 1, 0, 10), ("direct", 2, 2, 3, 3)}


def test_markov_matches_brute_force(spark):
    df = spark.createDataFrame(SESSIONS, SESSION_SCHEMA)
    result = {r.channel: r for r in attribution.removal_effects(_steps(df)).collect()}
    journeys = _journeys(SESSIONS)
    base = _conversion_probability(journeys)
    total = sum(1 for _, converted in journeys if converted)
    effects = {c: 1 - _conversion_probability(journeys, c) / base for c in ("search", "banner", "direct")}
    assert set(result) == set(effects)
    for channel, effect in effects.items():
        row = result[channel]
        assert row.conversion_probability == pytest.approx(float(base))
        assert row.removal_effect == pytest.approx(float(effect))
        assert row.attributed_conversions == pytest.approx(float(effect / sum(effects.values()) * total))
    assert sum(r.attributed_conversions for r in result.values()) == pytest.approx(total)


@pytest.mark.parametrize("bucket_seconds", [1, 25, 3600])
def test_markov_steps_do_not_depend_on_buckets(spark, bucket_seconds):
    df = spark.createDataFrame(SESSIONS, SESSION_SCHEMA)
    got = {(r.from_state, r.to_state): r.steps
           for r in _steps(df, bucket_seconds).collect()}
    expected = {}
    for path, converted in _journeys(SESSIONS):
        states = [attribution.START] + path + [attribution.CONVERSION if converted else attribution.NULL]
        for a, b in zip(states, states[1:]):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == expected


def test_markov_buckets_agree_on_sample_sessions(spark, sf001):
    sessions = modeling.channel_journeys(spark, sf001)
    whole = attribution.numbered_journeys(sessions, 1 << 40)
    assert sorted(map(tuple, sessions.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_markov_without_conversions_credits_nothing(spark):
    rows = [("a", 1, 1, "x", False), ("a", 2, 2, "y", False)]
    result = attribution.removal_effects(_steps(spark.createDataFrame(rows, SESSION_SCHEMA)))
    assert {r.channel: r.attributed_conversions for r in result.collect()} == {"x": 0.0, "y": 0.0}


def test_markov_with_thousands_of_labels(spark):
    # Every user meets a label of their own, then the shared one; every second user converts there.
    users = 2100
    df = spark.range(users).selectExpr("cast(id as string) user_pseudo_id", "id % 2 = 0 converts", "concat('label', id) own")
    df = df.selectExpr("user_pseudo_id", """explode(array(
        named_struct('ga_session_id', 1L, 'session_number', 1L, 'channel', own, 'converted', false),
        named_struct('ga_session_id', 2L, 'session_number', 2L, 'channel', 'shared', 'converted', converts))) s""").select(
        "user_pseudo_id", "s.*")
    result = {r.channel: r for r in attribution.removal_effects(_steps(df)).collect()}
    assert len(result) == users + 1
    assert result["shared"].removal_effect == pytest.approx(1.0)
    assert result["label7"].removal_effect == pytest.approx(1 / users)
    assert result["shared"].attributed_conversions == pytest.approx(users / 4)


def test_markov_without_sessions_is_empty(spark):
    steps = _steps(spark.createDataFrame([], SESSION_SCHEMA))
    assert attribution.removal_effects(steps).count() == 0


def test_markov_job_credits_every_conversion(spark, sf001):
    result = modeling.markov_channel_attribution(spark, sf001).collect()
    journeys = modeling.channel_journeys(spark, sf001).where("converted").count()
    assert sum(r.attributed_conversions for r in result) == pytest.approx(journeys)
    assert all(0.0 <= r.removal_effect <= 1.0 for r in result)


def test_first_and_last_touches_credit_every_conversion(spark, sf001):
    rows = modeling.first_last_touch_attribution(spark, sf001).collect()
    conversions = sum(r.first_conversions for r in rows)
    assert conversions == sum(r.last_conversions for r in rows) > 0
    assert sum(r.markov_conversions for r in rows) == pytest.approx(conversions)
    assert sum(r.first_value for r in rows) == sum(r.last_value for r in rows) == pytest.approx(sum(r.markov_value for r in rows))


# --- the label model --------------------------------------------------------------------------


def test_traffic_tokens_odd_values(spark):
    rows = [(" Engine ", "CPC"), (None, None), ("카페", "제휴"), ("app.partner.example", "")]
    df = spark.createDataFrame(rows, "source string, medium string")
    got = [r.t for r in df.select(labels.traffic_tokens("source", "medium").alias("t")).collect()]
    assert got[0] == ["s=engine", "s~engine", "m=cpc", "m~cpc"]
    assert got[1] == ["s=(direct)", "s~direct", "m=(none)", "m~none"]
    assert got[2] == ["s=카페", "s~카페", "m=제휴", "m~제휴"]
    assert got[3] == ["s=app.partner.example", "s~app", "s~partner", "s~example", "m="]


def test_blank_labels_count_as_missing(spark):
    df = spark.createDataFrame([("x",), ("",), ("  ",), (None,)], "upstream_channel string")
    assert [r.h for r in df.select(labels.has_label("upstream_channel").alias("h")).collect()] == [
        True, False, False, False,
    ]


def test_label_model_learns_pairs(spark):
    rows = [("engine", "cpc", "search")] * 20 + [("engine", "organic", "organic")] * 20 + [
        ("da", "display", "banner")
    ] * 20
    df = labels.with_tokens(spark.createDataFrame(rows, "source string, medium string, upstream_channel string"))
    model = labels.fit_labels(df)
    probe = labels.with_tokens(spark.createDataFrame(
        [("Engine", "CPC ", None), ("engine", "organic", None), ("DA", None, None)],
        "source string, medium string, upstream_channel string",
    ))
    got = [r.predicted_channel for r in labels.predict_labels(model, probe).collect()]
    assert got == ["search", "organic", "banner"]


def test_label_model_held_out_accuracy(spark, sf001):
    row = modeling.channel_label_accuracy(spark, sf001).first()
    assert row.test_sessions > 0
    assert row.accuracy > 0.9
    assert row.accuracy > row.majority_accuracy


def test_classifier_predicts_every_unlabelled_session(spark, sf001):
    predicted = modeling.learned_channel_classifier(spark, sf001)
    sessions = modeling._all_sessions(spark, sf001, modeling.DEFAULT_SPEC)
    missing = sessions.where(~labels.has_label("upstream_channel")).count()
    assert predicted.count() == missing
    assert predicted.where(F.col("predicted_channel").isNull()).count() == 0


# --- the forecast -----------------------------------------------------------------------------


def _shard(d):
    return d.strftime("%Y%m%d")


def test_forecast_recovers_weekly_pattern(spark):
    start = date(2027, 1, 4)  # a Monday
    rows = []
    for i in range(28):
        d = start + timedelta(days=i)
        rows.append((_shard(d), "a", 10 + d.weekday()))
        if d.weekday() == 0:
            rows.append((_shard(d), "b", 5))  # b only on Mondays; other days are zero
    daily = spark.createDataFrame(rows, "session_date string, channel string, users long")
    profile = forecast.weekday_profile(daily, _shard(start), _shard(start + timedelta(days=27)))
    ahead = forecast.forecast_days(profile, "20270201", "20270207").collect()
    got = {(r.channel, r.session_date): (r.forecast_users, r.low, r.high, r.history_days) for r in ahead}
    for i in range(7):
        d = date(2027, 2, 1) + timedelta(days=i)
        assert got[("a", _shard(d))] == (10 + d.weekday(), 10 + d.weekday(), 10 + d.weekday(), 4)
        assert got[("b", _shard(d))] == ((5.0, 5, 5, 4) if d.weekday() == 0 else (0.0, 0, 0, 4))


def test_forecast_matches_brute_force_means(spark, sf001):
    as_of = "20270114"
    got = {(r.channel, r.session_date): r.forecast_users
           for r in modeling.first_visit_forecast(spark, sf001, as_of, history_days=14).collect()}
    history_start = "20270101"
    events = modeling.scan_events(spark, f"{sf001}/web_events.parquet", history_start, as_of)
    daily = forecast.daily_channel_users(modeling.pipeline.classified_of(events)).collect()
    counts = {(r.channel, r.session_date): r.users for r in daily if history_start <= r.session_date <= as_of}
    channels = {c for c, _ in counts}
    present = {r.shard for r in events.select("shard").distinct().collect()}  # a day that never arrived says nothing
    days = [d for d in (date(2027, 1, 1) + timedelta(days=i) for i in range(14)) if _shard(d) in present]
    assert {c for c, _ in got} == channels
    assert {d for _, d in got} == {_shard(date(2027, 1, 15) + timedelta(days=i)) for i in range(17)}
    for (channel, day), value in got.items():
        weekday = date(int(day[:4]), int(day[4:6]), int(day[6:])).weekday()
        same = [counts.get((channel, _shard(d)), 0) for d in days if d.weekday() == weekday]
        assert value == pytest.approx(sum(same) / len(same))


def test_forecast_on_month_end_is_empty(spark, sf001):
    assert modeling.first_visit_forecast(spark, sf001, "20270131").count() == 0
