"""Forecasting daily first-visit users by channel for the rest of a month.

The model is a same-weekday mean: for each channel, the forecast for a future
day is the mean of the channel's daily users on that weekday over the trailing
history window (days without users count as zero, days without data not at
all), with the lowest and
highest of those days as a band. It is computed with aggregations and joins
on (channel, weekday); channels and days are expanded per channel row with
``sequence``, so no table is crossed with another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE_FORMAT = "yyyyMMdd"


def _date(c: Column | str) -> Column:
    return F.to_date(F.col(c) if isinstance(c, str) else c, DATE_FORMAT)


def daily_channel_users(classified: DataFrame) -> DataFrame:
    """Exact distinct users per (session_date, channel) of classified first-visit sessions."""
    return classified.groupBy("session_date", "channel").agg(
        F.count_distinct("user_pseudo_id").cast("long").alias("users")
    )


def weekday_profile(daily: DataFrame, history_start: str, history_end: str, present: DataFrame | None = None) -> DataFrame:
    """Per channel and weekday of [history_start, history_end]: mean, lowest and highest daily users.

    Every channel with users in the window gets every day of the window, zero
    where it had none. ``present`` lists the days that have data (``shard``);
    other days are left out, and ``history_days`` counts the rest.
    """
    window = daily.where(F.col("session_date").between(F.lit(history_start), F.lit(history_end)))
    channels = window.select("channel").distinct()
    days = channels.select(
        "channel",
        F.explode(F.sequence(_date(F.lit(history_start)), _date(F.lit(history_end)))).alias("day"),
    ).withColumn("session_date", F.date_format("day", DATE_FORMAT))
    if present is not None:
        days = days.join(present.select(F.col("shard").alias("session_date")).distinct(), "session_date", "left_semi")
    filled = days.join(window, ["channel", "session_date"], "left").select(
        "channel", F.dayofweek("day").alias("weekday"), F.coalesce("users", F.lit(0)).alias("users")
    )
    return filled.groupBy("channel", "weekday").agg(
        F.avg("users").alias("forecast_users"),
        F.min("users").alias("low"),
        F.max("users").alias("high"),
        F.count(F.lit(1)).alias("history_days"),
    )


def forecast_days(profile: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """The profile applied to every day of [first_day, last_day], per channel."""
    channels = profile.select("channel").distinct()
    days = channels.select(
        "channel", F.explode(F.sequence(_date(F.lit(first_day)), _date(F.lit(last_day)))).alias("day")
    ).withColumn("weekday", F.dayofweek("day"))
    return days.join(profile, ["channel", "weekday"]).select(
        "channel",
        F.date_format("day", DATE_FORMAT).alias("session_date"),
        "forecast_users",
        "low",
        "high",
        "history_days",
    )
