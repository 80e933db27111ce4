"""Defaulted traffic, source/medium and channel assignment for sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstvisit.functions.channels import defaulted, resolve_channel, rule_channel
from firstvisit.spec import DEFAULT_SPEC, ReportSpec


def default_traffic(df: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds ``default_source`` and ``default_medium``: NULLs become the placeholders, independently."""
    return df.withColumns(
        {
            "default_source": defaulted("source", spec.default_source),
            "default_medium": defaulted("medium", spec.default_medium),
        }
    )


def assign_channels(df: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds ``source_medium``, ``rule_channel`` and ``channel`` to rows with defaulted traffic.

    ``source_medium`` keeps case and spaces. ``channel`` is the upstream label
    when set (even '' or an unknown label), else the rule channel.
    """
    rule = rule_channel("default_source", "default_medium", spec)
    return df.withColumn("rule_channel", rule).withColumns(
        {
            "source_medium": F.concat(F.col("default_source"), F.lit(" / "), F.col("default_medium")),
            "channel": resolve_channel("upstream_channel", F.col("rule_channel"), spec),
        }
    )


def exclude_channels(df: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Drops rows whose channel is exactly one of the excluded labels, before any counting."""
    if not spec.excluded_channels:
        return df
    return df.where(~F.col("channel").isin(list(spec.excluded_channels)))


def classify_sessions(segmented: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Kept first-visit sessions with source/medium and channel, excluded channels removed."""
    return exclude_channels(assign_channels(default_traffic(segmented, spec), spec), spec)
