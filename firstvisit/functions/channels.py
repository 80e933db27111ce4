"""Marketing-channel assignment and display ranking as single Column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstvisit.spec import DEFAULT_SPEC, UNRANKED, ReportSpec


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def defaulted(value: Column | str, default: str) -> Column:
    """A traffic field with its NULL replaced by the report's placeholder."""
    return F.coalesce(_col(value), F.lit(default))


def rule_channel(source: Column | str, medium: Column | str, spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """Channel from the ordered fallback rules over defaulted source and medium.

    Exact rules need both values in exact case; the others need either value
    to equal a listed one as a whole string, ignoring case. No match gives the
    fallback label. Literal ``isin`` lists keep the test inside codegen.
    """
    source, medium = _col(source), _col(medium)
    expr = None
    for rule in spec.channel_rules:
        if rule.exact:
            parts = []
            if rule.sources:
                parts.append(source.isin(list(rule.sources)))
            if rule.mediums:
                parts.append(medium.isin(list(rule.mediums)))
            cond = reduce(lambda a, b: a & b, parts)
        else:
            parts = []
            if rule.sources:
                parts.append(F.lower(source).isin([s.lower() for s in rule.sources]))
            if rule.mediums:
                parts.append(F.lower(medium).isin([m.lower() for m in rule.mediums]))
            cond = reduce(lambda a, b: a | b, parts)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    if expr is None:
        return F.lit(spec.fallback_channel)
    return expr.otherwise(F.lit(spec.fallback_channel))


def resolve_channel(upstream: Column | str, rule: Column, spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """Any non-NULL upstream label wins (even '' or an unknown one); otherwise the rule channel."""
    if not spec.use_upstream_channel:
        return rule
    return F.coalesce(_col(upstream), rule)


def channel_rank(label: Column | str, spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """Position of the first display prefix the label starts with, else 99."""
    label = _col(label)
    expr = None
    for i, prefix in enumerate(spec.display_prefixes):
        cond = F.coalesce(label.startswith(prefix), F.lit(False))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return (expr.otherwise(F.lit(UNRANKED)) if expr is not None else F.lit(UNRANKED)).cast("int")
