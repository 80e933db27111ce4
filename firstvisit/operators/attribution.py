"""Markov-chain channel attribution with removal effects.

Each user's sessions, in start order, form journeys through channel states.
A session with a conversion event closes a journey (the next session starts a
new one); sessions after a user's last conversion form a journey that ends
without one. Counting every step of every journey gives the first-order
transition counts between the states ``(start)``, the channels,
``(conversion)`` and ``(null)``.

The removal effect of a channel is the share of the chain's conversion
probability (from ``(start)``) that is lost when every step into that channel
ends the journey instead: the chance to reach the channel times the chance to
convert from there. Conversions are credited to channels in proportion to
their removal effects.

Both chances follow from the expected visits between states, the sum of all
powers of the transition matrix. The matrix is distributed in blocks, so any
number of channel labels can take part.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.mllib.linalg.distributed import BlockMatrix, CoordinateMatrix
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstvisit.sources.storage import shared_root

START = "(start)"
CONVERSION = "(conversion)"
NULL = "(null)"

# Rows and columns of a matrix block (8 MB of doubles).
BLOCK = 1024

# Powers of the transition matrix below this no longer change the sum.
NEGLIGIBLE = 1e-13

# Width of the buckets of start times that order a user's sessions: one hour.
BUCKET_SECONDS = 3600


def numbered_journeys(sessions: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """``sessions`` with the number of their journey among the user's, from 0, and the session before in it.

    ``sessions`` needs user_pseudo_id, ga_session_id, started (in
    microseconds), channel and converted (boolean). A user's sessions are
    ordered by ``started``, then session id; a converted one ends its journey.
    Adds journey, previous_channel (NULL at a journey's start) and last (the
    user's last session).

    No user's whole history lies in one task: sessions are ordered within
    (user, start bucket), and running totals over the buckets, one row each,
    join their parts. The narrow session rows are checkpointed, as both steps
    read them.
    """
    shared_root(sessions.sparkSession)
    order = ["started", "ga_session_id"]
    bucket = F.floor(F.col("started") / F.lit(bucket_seconds * 1_000_000)).cast("long")
    narrow = sessions.select("user_pseudo_id", *order, "channel", "converted", bucket.alias("bucket")).checkpoint()
    ended = F.col("converted").cast("long")
    within = Window.partitionBy("user_pseudo_id", "bucket").orderBy(*order)
    placed = narrow.select(
        "*",
        F.coalesce(F.sum(ended).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ended_before"),
        F.lag(F.struct("channel", "converted")).over(within).alias("previous"),
    )
    buckets = narrow.groupBy("user_pseudo_id", "bucket").agg(
        F.sum(ended).alias("ended"), F.max(F.struct(*order, "channel", "converted")).alias("latest"))
    across = Window.partitionBy("user_pseudo_id").orderBy("bucket")
    buckets = buckets.select(
        "user_pseudo_id", "bucket", F.col("latest.started").alias("latest_start"), F.col("latest.ga_session_id").alias("latest_id"),
        F.coalesce(F.sum("ended").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ended_earlier"),
        F.lag(F.struct("latest.channel", "latest.converted")).over(across).alias("earlier"),
        F.lead("bucket").over(across).isNull().alias("last_bucket"),
    )
    previous = F.coalesce("previous", "earlier")
    is_latest = (F.col("started") == F.col("latest_start")) & (F.col("ga_session_id") == F.col("latest_id"))
    return placed.join(buckets, ["user_pseudo_id", "bucket"]).select(
        "user_pseudo_id", *order, "channel", "converted",
        (F.col("ended_before") + F.col("ended_earlier")).alias("journey"),
        F.when(~previous["converted"], previous["channel"]).alias("previous_channel"),
        (previous.isNull() | previous["converted"]).alias("first_in_journey"),
        (F.col("last_bucket") & is_latest).alias("last"),
    )


def journey_steps(journeys: DataFrame) -> DataFrame:
    """Transition counts (from_state, to_state, steps) of numbered journeys."""
    enter = F.struct(
        F.when(F.col("first_in_journey"), F.lit(START)).otherwise(F.col("previous_channel")).alias("from_state"),
        F.col("channel").alias("to_state"))
    end = F.when(F.col("converted"), F.lit(CONVERSION)).when(F.col("last"), F.lit(NULL))
    leave = F.when(end.isNotNull(), F.struct(F.col("channel").alias("from_state"), end.alias("to_state")))
    return (
        journeys.select(F.explode(F.array_compact(F.array(enter, leave))).alias("step"))
        .groupBy(F.col("step.from_state").alias("from_state"), F.col("step.to_state").alias("to_state"))
        .agg(F.count(F.lit(1)).alias("steps"))
    )


def touch_credits(journeys: DataFrame, values: DataFrame) -> DataFrame:
    """Per channel: converted journeys that begin and end with it, and their value.

    ``values`` has the value of a session's purchases (user_pseudo_id,
    ga_session_id, value), one row a session. A journey's first and last
    channel come from least and greatest sessions, so a long journey is
    combined before it is moved.
    """
    session = F.struct("started", "ga_session_id", "channel")
    ends = journeys.groupBy("user_pseudo_id", "journey").agg(
        F.min(session).alias("first"), F.max(session).alias("last"), F.bool_or("converted").alias("converted"))
    ends = ends.where("converted").select(
        "user_pseudo_id", F.col("last.ga_session_id").alias("ga_session_id"),
        F.col("first.channel").alias("first"), F.col("last.channel").alias("last"))
    paid = ends.join(values, ["user_pseudo_id", "ga_session_id"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    touches = F.explode(F.array(F.struct(F.col("first").alias("channel"), F.lit(True).alias("opens")),
                                F.struct(F.col("last").alias("channel"), F.lit(False).alias("opens"))))
    return paid.select("value", touches.alias("touch")).groupBy(F.col("touch.channel").alias("channel")).agg(
        F.count_if("touch.opens").alias("first_conversions"), F.count_if(~F.col("touch.opens")).alias("last_conversions"),
        F.sum(F.when(F.col("touch.opens"), F.col("value")).otherwise(0)).alias("first_value"),
        F.sum(F.when(~F.col("touch.opens"), F.col("value")).otherwise(0)).alias("last_value"))


def expected_visits(steps: BlockMatrix) -> BlockMatrix:
    """Visits to each state (column) expected from each state (row) on, its own start included.

    ``steps`` holds the probabilities between states that a journey leaves
    again. Each round doubles the number of steps that the sum covers.
    """
    spark_context = steps.blocks.context
    states = steps.numRows()
    ones = CoordinateMatrix(spark_context.range(states).map(lambda i: (i, i, 1.0)), states, states)
    visits, power = ones.toBlockMatrix(BLOCK, BLOCK), steps.persist(StorageLevel.MEMORY_AND_DISK)
    while power.blocks.map(lambda block: float(np.abs(block[1].toArray()).max())).fold(0.0, max) > NEGLIGIBLE:
        visits = visits.add(power.multiply(visits)).persist(StorageLevel.MEMORY_AND_DISK)
        power = power.multiply(power).persist(StorageLevel.MEMORY_AND_DISK)
    return visits


def _block_values(block) -> list[tuple[int, float, float]]:
    """(state, visits from the first state, visits from itself) as far as a block of expected visits holds them."""
    (row, column), matrix = block
    values = matrix.toArray()
    from_first = values[0] if row == 0 else np.zeros(values.shape[1])
    from_itself = np.diag(values) if row == column else np.zeros(values.shape[1])
    return [(column * BLOCK + i, float(a), float(b)) for i, (a, b) in enumerate(zip(from_first, from_itself))]


def _chances(transitions: DataFrame) -> DataFrame:
    """(state, reached, converts): the chance to get from (start) to each state, and from there to a conversion."""
    spark = transitions.sparkSession
    names = transitions.select("from_state").where(F.col("from_state") != START).distinct()
    numbered = names.rdd.map(lambda row: row[0]).zipWithIndex().map(lambda pair: (pair[0], pair[1] + 1))
    states = spark.createDataFrame(
        spark.sparkContext.parallelize([(START, 0)], 1).union(numbered), "state string, number long").checkpoint()
    size = states.count()
    leaving = transitions.groupBy("from_state").agg(F.sum("steps").alias("leaving"))
    shares = transitions.join(leaving, "from_state").withColumn("share", F.col("steps") / F.col("leaving")).join(
        states.select(F.col("state").alias("from_state"), F.col("number").alias("row")), "from_state")
    inner = shares.join(states.select(F.col("state").alias("to_state"), F.col("number").alias("column")), "to_state")
    ends = shares.where(F.col("to_state") == CONVERSION).select("row", F.lit(0).cast("long"), "share")

    def matrix(entries: DataFrame, columns: int) -> BlockMatrix:
        entries = entries.unionAll(spark.range(1).selectExpr("id", "id", "0D"))  # a matrix needs an entry
        return CoordinateMatrix(entries.rdd.map(tuple), size, columns).toBlockMatrix(BLOCK, BLOCK)

    visits = expected_visits(matrix(inner.select("row", "column", "share"), size))
    met = spark.createDataFrame(visits.blocks.flatMap(_block_values), "number long, from_first double, from_itself double")
    met = met.groupBy("number").agg((F.sum("from_first") / F.sum("from_itself")).alias("reached"))
    converts = spark.createDataFrame(
        visits.multiply(matrix(ends, 1)).blocks.flatMap(
            lambda block: [(block[0][0] * BLOCK + i, float(v)) for i, v in enumerate(block[1].toArray()[:, 0])]),
        "number long, converts double")
    return states.join(met, "number").join(converts, "number", "left").select(
        "state", "reached", F.coalesce("converts", F.lit(0.0)).alias("converts"))


def removal_effects(transitions: DataFrame) -> DataFrame:
    """Per channel: conversions credited by removal effect.

    Columns: channel, journeys_through (steps out of the channel),
    conversions (journeys the channel closed with a conversion),
    conversion_probability (of the whole chain), removal_effect and
    attributed_conversions (all conversions shared by removal effect).
    Without journeys there are no rows.
    """
    shared_root(transitions.sparkSession)
    # Later steps read the counts several times, but not the sessions behind them.
    transitions = transitions.checkpoint()
    chances = _chances(transitions).checkpoint()
    base = chances.where(F.col("state") == START).first()["converts"]
    out_steps = transitions.where(F.col("from_state") != START).groupBy(F.col("from_state").alias("channel")).agg(
        F.sum("steps").alias("journeys_through"),
        F.sum(F.when(F.col("to_state") == CONVERSION, F.col("steps")).otherwise(0)).alias("conversions"),
    )
    effect = F.least(F.lit(1.0), F.col("reached") * F.col("converts") / F.lit(base)) if base > 0 else F.lit(0.0)
    with_effect = out_steps.join(chances.withColumnRenamed("state", "channel"), "channel").select(
        "channel", "journeys_through", "conversions",
        F.lit(base).alias("conversion_probability"), effect.alias("removal_effect"),
    )
    totals = with_effect.agg(F.sum("removal_effect"), F.sum("conversions")).first()
    credit = F.col("removal_effect") / totals[0] * totals[1] if totals[0] else F.lit(0.0)
    return with_effect.withColumn("attributed_conversions", credit)
