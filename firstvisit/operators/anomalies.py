"""Days on which a channel's first-visit users lie far from their usual level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _median(values: Column) -> Column:
    """Median of a short array; of an even number of values, the mean of the middle two."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def channel_anomalies(report: DataFrame, start: str, end: str, window: int, threshold: float) -> DataFrame:
    """Users of every day and channel beside the median of the ``window`` days before, and whether they are far off.

    A day is anomalous if it differs from the median by more than ``threshold``
    times the median of those days' own differences (one user at least). The
    rows of a null channel are for all channels together. Days without users
    count as 0; the first ``window`` days have no usual level yet.
    """
    day_of = lambda text: F.to_date(F.lit(text), "yyyyMMdd")
    counted = report.where("level in ('date', 'date_channel')").select("session_date", F.col("channel").alias("counted"), F.col("users").alias("found"))
    everything = report.sparkSession.range(1).select(F.lit(None).cast("string").alias("channel"))
    channels = report.where("level = 'date_channel'").select("channel").distinct().unionAll(everything)
    days = channels.select("channel", F.explode(F.sequence(day_of(start), day_of(end))).alias("day")).select(
        F.date_format("day", "yyyyMMdd").alias("session_date"), "channel")
    users = days.join(counted, (days.session_date == counted.session_date) & F.col("channel").eqNullSafe(F.col("counted")), "left").select(
        days.session_date, "channel", F.coalesce("found", F.lit(0)).alias("users"))
    # At most one row per day for each channel.
    before = F.collect_list("users").over(Window.partitionBy("channel").orderBy("session_date").rowsBetween(-window, -1))
    users = users.withColumn("before", before).withColumn("before", F.when(F.size("before") == window, F.col("before")))
    users = users.withColumn("usual", _median(F.col("before")))
    users = users.withColumn("spread", _median(F.transform("before", lambda n: F.abs(n - F.col("usual")))))
    far = F.abs(F.col("users") - F.col("usual")) > threshold * F.greatest("spread", F.lit(1.0))
    return users.select("session_date", "channel", "users", "usual", "spread", far.alias("anomalous"))
