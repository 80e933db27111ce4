"""Typed access to the repeated key/value parameter bag of an event."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from firstvisit.spec import DEFAULT_SPEC, ReportSpec


def param_value(bag: Column | str, key: str, slot: str, on_duplicate: str = "raise",
                checked: Column | None = None) -> Column:
    """Value in ``slot`` (``int_value`` or ``string_value``) of the entry named ``key``.

    An absent key, a NULL or empty bag, or a value held only in the other slot
    gives NULL. A key that occurs twice has no single value: evaluating the
    column then fails, in rows where ``checked`` holds (default: all). With
    ``on_duplicate="first"`` the first entry counts. It stays a JVM
    higher-order function: no explode, no regroup.
    """
    if on_duplicate not in ("raise", "first"):
        raise ValueError(f"on_duplicate must be 'raise' or 'first', got {on_duplicate!r}")
    bag = F.col(bag) if isinstance(bag, str) else bag
    found = F.filter(bag, lambda p: p["key"] == F.lit(key))
    if on_duplicate == "first":
        return F.get(found, 0)["value"][slot]
    checked = F.lit(True) if checked is None else checked

    def single(entry: Column, place: Column) -> Column:
        repeated = F.raise_error(F.lit(f"event parameter {key!r} occurs more than once in a row"))
        return F.when((place > 0) & checked, repeated).otherwise(entry["value"][slot])

    return F.get(F.transform(found, single), 0)


def repeats_parameter(bag: Column | str, spec: ReportSpec = DEFAULT_SPEC) -> Column:
    """True when a parameter that the report reads occurs twice or more; other repeated keys are harmless."""
    return reduce(lambda a, b: a | b, [key_count(bag, key) > 1 for key in spec.parameter_keys])


def key_count(bag: Column | str, key: str) -> Column:
    """Number of entries named ``key`` in the bag (0 for a NULL bag)."""
    bag = F.col(bag) if isinstance(bag, str) else bag
    return F.coalesce(F.size(F.filter(bag, lambda p: p["key"] == F.lit(key))), F.lit(0))


def has_int_param(bag: Column | str, key: str) -> Column:
    """True when some entry named ``key`` has a non-NULL ``int_value``; false for NULL bags."""
    bag = F.col(bag) if isinstance(bag, str) else bag
    return F.coalesce(
        F.exists(bag, lambda p: (p["key"] == F.lit(key)) & p["value"]["int_value"].isNotNull()), F.lit(False)
    )


def has_repeated_key(bag: Column | str) -> Column:
    """True when any key occurs twice or more in the bag; false for NULL or empty bags."""
    bag = F.col(bag) if isinstance(bag, str) else bag
    keys = F.transform(bag, lambda p: p["key"])
    return F.coalesce(F.size(keys) > F.size(F.array_distinct(keys)), F.lit(False))
