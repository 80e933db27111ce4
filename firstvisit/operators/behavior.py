"""What newly acquired users do on the site: steps toward a purchase, and moves from page to page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firstvisit.functions.urls import landing_path
from firstvisit.operators.acquisition import DAY_MICROS
from firstvisit.operators.sessions import SESSION_KEY


def funnel(users: DataFrame, identified: DataFrame, steps: tuple[tuple[str, str], ...], days: int) -> DataFrame:
    """Users per acquisition channel and step, and their share of the channel's users; step 0 is all of these.

    ``users`` has user_pseudo_id, started (microseconds) and channel. A step is
    an event name and the beginning of a path; it counts within ``days`` of the
    start and later than the step before. Only events that meet some step are
    moved, each once however often it was exported.
    """
    path = landing_path("page_location")
    meets = {f"step_{i}": (F.col("event_name") == name) & path.startswith(prefix) for i, (name, prefix) in enumerate(steps)}
    hits = identified.select("user_pseudo_id", "event_timestamp", *(met.alias(name) for name, met in meets.items()))
    hits = hits.where(" or ".join(meets)).distinct().join(users.select("user_pseudo_id", "started"), "user_pseudo_id")
    since = F.col("event_timestamp") - F.col("started")
    hits = hits.where(since.between(0, days * DAY_MICROS)).withColumn("at", F.col("started") - 1)
    own = Window.partitionBy("user_pseudo_id")
    reached = F.lit(0)
    for name in meets:
        later = F.when(F.col(name) & (F.col("event_timestamp") > F.col("at")), F.col("event_timestamp"))
        hits = hits.withColumn("at", F.min(later).over(own)).withColumn(f"{name}_reached", F.col("at").isNotNull().cast("int"))
        reached = reached + F.col(f"{name}_reached")
    last = hits.groupBy("user_pseudo_id").agg(F.max(reached).alias("last"))
    counts = [F.count_if(F.coalesce("last", F.lit(0)) >= i) for i in range(len(steps) + 1)]
    totals = users.join(last, "user_pseudo_id", "left").groupBy("channel").agg(F.array(*counts).alias("counts"))
    return totals.select("channel", F.posexplode("counts").alias("step", "users"), (F.col("users") / F.col("counts")[0]).alias("share"))


def page_flow(sessions: DataFrame, identified: DataFrame, page_view: str = "page_view") -> DataFrame:
    """Moves between the paths that sessions view one after the other, with their share of all moves from the same path.

    A null ``from_path`` is the entry and a null ``to_path`` the exit. Views
    repeated by the export count once; paths are cut before the query string.
    """
    views = identified.where((F.col("event_name") == page_view) & F.col("page_location").isNotNull())
    views = views.select(*SESSION_KEY, "event_timestamp", "page_location").distinct().join(sessions.select(*SESSION_KEY), SESSION_KEY, "left_semi")
    path = F.regexp_extract(landing_path("page_location"), r"^[^?]*", 0)
    order = Window.partitionBy(*SESSION_KEY).orderBy("event_timestamp", "page_location")
    views = views.withColumn("path", path)
    moves = views.select(*SESSION_KEY, F.lag("path").over(order).alias("from_path"), F.col("path").alias("to_path"),
                         F.lead(F.lit(True)).over(order).isNull().alias("last"))
    move = F.struct("from_path", "to_path")
    leaving = F.struct(F.col("to_path").alias("from_path"), F.lit(None).cast("string").alias("to_path"))
    moves = moves.select(*SESSION_KEY, F.inline(F.when(F.col("last"), F.array(move, leaving)).otherwise(F.array(move))))
    # Counted per session first, so that distinct sessions are plain rows afterwards.
    counts = moves.groupBy(*SESSION_KEY, "from_path", "to_path").count().groupBy("from_path", "to_path").agg(
        F.sum("count").alias("moves"), F.count(F.lit(1)).alias("sessions"))
    totals = counts.groupBy(F.col("from_path").alias("start")).agg(F.sum("moves").alias("total"))
    return counts.join(totals, F.col("from_path").eqNullSafe(F.col("start"))).select(
        "from_path", "to_path", "moves", "sessions", (F.col("moves") / F.col("total")).alias("share"))
