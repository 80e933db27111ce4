"""Small builders for event rows and order-free result comparison."""

from __future__ import annotations

import math

import pandas as pd

from firstvisit.schema import EVENT_SCHEMA


def param(key, string_value=None, int_value=None):
    return {"key": key, "value": {"string_value": string_value, "int_value": int_value}}


def traffic(source=None, medium=None, channel=None, manual=None):
    """A last-click struct with the cross-channel tuple set (or None for a NULL struct)."""
    return {
        "cross_channel_campaign": {"source": source, "medium": medium, "primary_channel_group": channel},
        "manual_campaign": manual,
    }


def event(user, ts, name="page_view", sid=None, number=None, url=None, src=None, med=None, channel=None,
          date="20270105", shard=None, bag=None, last_click="set"):
    """One raw event row; ``bag`` overrides the parameters built from sid/number/url."""
    if bag is None:
        bag = []
        if sid is not None:
            bag.append(param("ga_session_id", int_value=sid))
        if number is not None:
            bag.append(param("ga_session_number", int_value=number))
        if url is not None:
            bag.append(param("page_location", string_value=url))
    click = traffic(src, med, channel) if last_click == "set" else last_click
    return (user, date, ts, name, bag, click, shard or date)


def events_frame(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def _norm(value):
    if value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if isinstance(value, float) and not math.isnan(value) and value == int(value):
        return int(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, float):
        # Means summed in another order differ in the last bits.
        return float(f"{value:.12g}")
    return value


def as_rows(records, columns):
    """Order-free comparable form: a sorted list of tuples with integral floats as ints."""
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((v is None, str(v)) for v in t))
