"""Estimated counts for monitoring: HyperLogLog distinct users, quantile sketches, frequent items.

Each estimate is a bounded-size sketch merged across tasks, so its cost
does not depend on how many rows one group holds. They serve monitoring and
quick looks; the published report always counts users exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstvisit.functions.urls import landing_path
from firstvisit.operators.report import GROUPING_SETS, REPORT_DIMS, ensure_total, level_label
from firstvisit.spec import DEFAULT_SPEC, ReportSpec

# Relative standard deviation of the HyperLogLog++ estimates (1%).
DISTINCT_RSD = 0.01
# Register count (log2) of the report's HyperLogLog sketches: 2^14 registers,
# a relative standard error of about 0.8%; small groups stay exact lists.
SKETCH_LG_K = 14
# Rank accuracy of the quantile sketch: rank error about 1/10000 of the rows.
QUANTILE_ACCURACY = 10000
# Counters kept by the frequent-items sketch; its count error is a few 1/10000 of the rows.
FREQUENT_ITEMS_TRACKED = 10000


def estimated_levels(classified: DataFrame, lg_config_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users at the report's five levels; the total row always exists.

    Users are sketched once, per detail group (one pass over the sessions);
    the coarser levels merge the detail sketches. The detail table is bounded
    by days x channels x sources, so the merge is small whatever the traffic.
    """
    detail = classified.groupBy(*REPORT_DIMS).agg(
        F.hll_sketch_agg("user_pseudo_id", lg_config_k).alias("sketch")
    )
    grouped = detail.groupingSets(GROUPING_SETS, *REPORT_DIMS).agg(
        F.hll_union_agg("sketch", True).alias("merged"),
        F.grouping_id(*REPORT_DIMS).alias("gid"),
    )
    levels = grouped.select(
        level_label("gid").alias("level"), *REPORT_DIMS, F.hll_sketch_estimate("merged").alias("users")
    )
    return ensure_total(levels).select("level", *REPORT_DIMS, F.col("users").cast("double").alias("users_estimate"))


def estimated_daily_users(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per event date: estimated distinct non-NULL users and the exact row count."""
    return events.groupBy("event_date").agg(
        F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("users_estimate"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def duration_quantiles(classified: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per channel: exact session count and sketch median and 90th percentile of ``duration_s``."""
    q = F.percentile_approx("duration_s", [0.5, 0.9], accuracy)
    return classified.groupBy("channel").agg(F.count(F.lit(1)).cast("long").alias("sessions"), q.alias("q")).select(
        "channel", "sessions", F.col("q")[0].cast("double").alias("p50_s"), F.col("q")[1].cast("double").alias("p90_s")
    )


def heavy_landing_paths(flat: DataFrame, share: float = 0.0075, spec: ReportSpec = DEFAULT_SPEC,
                        tracked: int = FREQUENT_ITEMS_TRACKED) -> DataFrame:
    """Page paths whose estimated page views reach ``share`` of all page views.

    A frequent-items sketch per task is merged into one bounded sketch; its
    count error is far below the gap between the reporting threshold and the
    shares that must or must not be reported. Any path above ``share`` is
    among the top ``ceil(1/share)`` items, so that many are asked for.
    """
    views = flat.where(
        (F.col("event_name") == F.lit(spec.page_view_event)) & F.col("page_location").isNotNull()
    ).select(landing_path("page_location").alias("landing_path"))
    k = int(-(-1 // share))
    top = views.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(landing_path, {k}, {tracked})").alias("top"),
    )
    items = top.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias("landing_path"), F.col("t.count").cast("double").alias("views_estimate")
    )
    return items.where(F.col("views_estimate") >= F.lit(share) * F.col("n")).select("landing_path", "views_estimate")
