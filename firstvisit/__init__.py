"""First-visit acquisition analytics on Spark.

Turns daily, nested web-analytics event exports into sessions, applies the
first-visit segment and marketing-channel rules, counts distinct new visitors
exactly by day, channel and source, and publishes monthly report documents.
Every job is a chain of DataFrame transformations that Catalyst plans as one
lazy query.
"""

from firstvisit.spec import DEFAULT_SPEC, MANUAL_ATTRIBUTION_SPEC, ChannelRule, ReportSpec

__all__ = ["DEFAULT_SPEC", "MANUAL_ATTRIBUTION_SPEC", "ChannelRule", "ReportSpec"]
