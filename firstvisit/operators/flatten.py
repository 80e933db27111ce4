"""Flattening nested events into scalar columns, and the identity filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstvisit.functions.params import param_value
from firstvisit.spec import DEFAULT_SPEC, ReportSpec

FLAT_COLUMNS = [
    "user_pseudo_id",
    "event_date",
    "event_timestamp",
    "event_name",
    "ga_session_id",
    "ga_session_number",
    "page_location",
    "source",
    "medium",
    "upstream_channel",
    "shard",
]


def flatten_events(events: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per event with session id, session number, page URL and the traffic tuple.

    Parameters come from the bag's typed slots; the traffic tuple comes from
    ``spec.traffic_field`` and is NULL wherever an enclosing struct is NULL.
    A row with a user that repeats one of these parameters fails the job,
    unless ``spec.on_duplicate`` is "first".
    With ``use_upstream_channel`` off the upstream label is always NULL.
    """
    traffic = f"session_traffic_source_last_click.{spec.traffic_field}"
    upstream = (
        F.col(f"{traffic}.primary_channel_group")
        if spec.use_upstream_channel
        else F.lit(None).cast("string")
    )

    def param(key: str, slot: str):
        return param_value("event_params", key, slot, spec.on_duplicate, F.col("user_pseudo_id").isNotNull())

    return events.select(
        "user_pseudo_id",
        "event_date",
        "event_timestamp",
        "event_name",
        param(spec.session_id_key, "int_value").alias("ga_session_id"),
        param(spec.session_number_key, "int_value").alias("ga_session_number"),
        param(spec.page_location_key, "string_value").alias("page_location"),
        F.col(f"{traffic}.source").alias("source"),
        F.col(f"{traffic}.medium").alias("medium"),
        upstream.alias("upstream_channel"),
        "shard",
    )


def identified_events(flat: DataFrame) -> DataFrame:
    """Events that can form sessions: a user (the empty string counts) and an integer session id."""
    return flat.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
