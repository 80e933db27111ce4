"""Model jobs over the export tables: channel attribution, label learning and forecasting.

Each function takes a SparkSession and a folder holding the export tables,
plus its own parameters, and returns a DataFrame.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firstvisit.functions.calendar import last_day_of_month
from firstvisit.jobs.report import table
from firstvisit.operators import attribution, classify, forecast, labels
from firstvisit.plans import pipeline
from firstvisit.sources.events import read_events, scan_events
from firstvisit.sources.storage import shared_root
from firstvisit.spec import DEFAULT_SPEC, ReportSpec

PREDICTION_COLUMNS = [
    "user_pseudo_id", "ga_session_id", "session_date", "source", "medium", "predicted_channel", "confidence",
]


def _all_sessions(spark: SparkSession, data_dir: str, spec: ReportSpec, extra_aggs: dict | None = None) -> DataFrame:
    return pipeline.sessions_of(read_events(spark, table(data_dir, "web_events")), spec, extra_aggs=extra_aggs)


# --- channel attribution ----------------------------------------------------------------


def channel_journeys(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Every session of the whole export with its channel, numbered by the user's journeys to a conversion event."""
    converted = F.max(F.col("event_name") == F.lit(spec.conversion_event))
    sessions = _all_sessions(spark, data_dir, spec, {"converted": converted, "started": F.min("event_timestamp")})
    return attribution.numbered_journeys(classify.assign_channels(classify.default_traffic(sessions, spec), spec))


def markov_channel_attribution(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Conversions credited to channels by removal effect in the Markov chain of users' session channels.

    Every session of the whole export takes part, with the report's channel
    (the upstream label, else the rules) and no channel excluded.
    """
    return attribution.removal_effects(attribution.journey_steps(channel_journeys(spark, data_dir, spec)))


def first_last_touch_attribution(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Conversions and their value credited to each journey's first and last channel, beside the Markov credit.

    A conversion is worth the purchases of the session that ends its journey.
    Every channel of any journey has a row.
    """
    purchases = spark.read.parquet(table(data_dir, "purchase_values"))
    values = purchases.groupBy("user_pseudo_id", "ga_session_id").agg(F.sum("value").alias("value"))
    journeys = channel_journeys(spark, data_dir, spec).checkpoint()
    touches = attribution.touch_credits(journeys, values).checkpoint()
    effects = attribution.removal_effects(attribution.journey_steps(journeys))
    total_effect = effects.agg(F.sum("removal_effect")).first()[0]
    total_value = touches.agg(F.sum("last_value")).first()[0]
    value = F.col("removal_effect") / total_effect * (total_value or 0) if total_effect else F.lit(0.0)
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("first_conversions", "last_conversions", "first_value", "last_value")]
    return effects.join(touches, "channel", "left").select(
        "channel", *counts[:2], F.col("attributed_conversions").cast("double").alias("markov_conversions"), *counts[2:],
        value.cast("double").alias("markov_value"))


# --- learning the upstream label ----------------------------------------------------------


def _tokenized_sessions(spark: SparkSession, data_dir: str, spec: ReportSpec) -> DataFrame:
    shared_root(spark)
    sessions = labels.with_tokens(_all_sessions(spark, data_dir, spec), spec)
    # Fitting reads the labelled sessions twice and prediction once more; a
    # checkpoint keeps the sessionizing shuffle to one run.
    return sessions.withColumn("labelled", labels.has_label("upstream_channel")).checkpoint()


def learned_channel_classifier(spark: SparkSession, data_dir: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Sessions without an upstream label, with the label predicted from their source and medium.

    The model is fitted on every session of the whole export that carries a
    label (blank labels count as missing).
    """
    sessions = _tokenized_sessions(spark, data_dir, spec)
    model = labels.fit_labels(sessions.where("labelled"))
    return labels.predict_labels(model, sessions.where(~F.col("labelled"))).select(*PREDICTION_COLUMNS)


def channel_label_accuracy(spark: SparkSession, data_dir: str, test_share: float = 0.2,
                           spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Held-out accuracy of the label model against always guessing the commonest label."""
    sessions = _tokenized_sessions(spark, data_dir, spec)
    return labels.held_out_accuracy(sessions.where("labelled"), test_share)


# --- forecasting the rest of a month --------------------------------------------------------


def _day(shard: str) -> date:
    return datetime.strptime(shard, "%Y%m%d").date()


def _shard(d: date) -> str:
    return d.strftime("%Y%m%d")


def latest_shard(spark: SparkSession, data_dir: str) -> str:
    """The newest shard present in the event table."""
    return read_events(spark, table(data_dir, "web_events")).agg(F.max("shard")).first()[0]


def first_visit_forecast(spark: SparkSession, data_dir: str, as_of: str | None = None, history_days: int = 28,
                         spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily first-visit users per channel forecast for the days of as_of's month after as_of.

    ``as_of`` (a yyyyMMdd shard, default the newest shard) is the last day with
    data; the trailing ``history_days`` ending there are counted exactly as the
    report counts them and averaged per weekday. Columns: month, channel,
    session_date, forecast_users, low, high, history_days.
    """
    as_of = as_of or latest_shard(spark, data_dir)
    last = _day(as_of)
    history_start = _shard(last - timedelta(days=history_days - 1))
    month_end = last_day_of_month(last)
    events = scan_events(spark, table(data_dir, "web_events"), history_start, as_of)
    daily = forecast.daily_channel_users(pipeline.classified_of(events, spec))
    profile = forecast.weekday_profile(daily, history_start, as_of, events.select("shard"))
    if month_end == last:
        return forecast.forecast_days(profile, as_of, as_of).where(F.lit(False)).select(
            F.lit(as_of[:4] + "-" + as_of[4:6]).alias("month"), "*"
        )
    ahead = forecast.forecast_days(profile, _shard(last + timedelta(days=1)), _shard(month_end))
    return ahead.select(F.lit(f"{as_of[:4]}-{as_of[4:6]}").alias("month"), "*")


def forecast_backtest(spark: SparkSession, data_dir: str, as_of: str = "20270114", history_days: int = 28,
                      spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The forecast made at ``as_of`` beside the users each later day of the month actually had."""
    predicted = first_visit_forecast(spark, data_dir, as_of, history_days, spec)
    last = _day(as_of)
    later = scan_events(spark, table(data_dir, "web_events"), _shard(last + timedelta(days=1)),
                        _shard(last_day_of_month(last)))
    actual = forecast.daily_channel_users(pipeline.classified_of(later, spec))
    return predicted.join(actual, ["channel", "session_date"], "left").select(
        "month", "channel", "session_date", "forecast_users", "low", "high",
        F.coalesce("users", F.lit(0)).alias("actual_users"),
    )
