"""Declared schemas of the event export and of the published documents."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PARAM_VALUE = StructType([StructField("string_value", StringType()), StructField("int_value", LongType())])
PARAM = StructType([StructField("key", StringType()), StructField("value", PARAM_VALUE)])

CROSS_CHANNEL_CAMPAIGN = StructType(
    [
        StructField("source", StringType()),
        StructField("medium", StringType()),
        StructField("primary_channel_group", StringType()),
    ]
)
MANUAL_CAMPAIGN = StructType([StructField("source", StringType()), StructField("medium", StringType())])
TRAFFIC = StructType(
    [
        StructField("cross_channel_campaign", CROSS_CHANNEL_CAMPAIGN),
        StructField("manual_campaign", MANUAL_CAMPAIGN),
    ]
)

# One row per logged hit; `shard` names the daily export table (yyyyMMdd).
EVENT_SCHEMA = StructType(
    [
        StructField("user_pseudo_id", StringType()),
        StructField("event_date", StringType()),
        StructField("event_timestamp", LongType()),
        StructField("event_name", StringType()),
        StructField("event_params", ArrayType(PARAM)),
        StructField("session_traffic_source_last_click", TRAFFIC),
        StructField("shard", StringType()),
    ]
)

EXPORT_LOG_SCHEMA = StructType(
    [
        StructField("export_id", LongType()),
        StructField("table_name", StringType()),
        StructField("shard", StringType()),
        StructField("exported_at", TimestampType()),
        StructField("status", StringType()),
    ]
)

MONTH_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("trigger", StringType()),
        StructField("month", StringType()),
        StructField("allow_partial", BooleanType()),
    ]
)

DATE_USERS = StructType([StructField("date", StringType()), StructField("users", LongType())])
CHANNEL_USERS = StructType([StructField("channel", StringType()), StructField("users", LongType())])
DATE_CHANNEL_USERS = StructType(
    [StructField("date", StringType()), StructField("channel", StringType()), StructField("users", LongType())]
)
DETAIL_USERS = StructType(
    [
        StructField("date", StringType()),
        StructField("channel", StringType()),
        StructField("source_medium", StringType()),
        StructField("users", LongType()),
    ]
)

# A published month document; `month` is also the folder it is stored under.
MONTH_DOCUMENT_SCHEMA = StructType(
    [
        StructField("month", StringType()),
        StructField("generated_at", StringType()),
        StructField("source", StringType()),
        StructField("days_available", LongType()),
        StructField("partial", BooleanType()),
        StructField("total_users", LongType()),
        StructField("by_date", ArrayType(DATE_USERS)),
        StructField("by_channel", ArrayType(CHANNEL_USERS)),
        StructField("by_date_channel", ArrayType(DATE_CHANNEL_USERS)),
        StructField("rows", ArrayType(DETAIL_USERS)),
    ]
)

MONTH_INDEX_SCHEMA = StructType(
    [StructField("months", ArrayType(StringType())), StructField("updated_at", StringType())]
)
