"""Month validation, month bounds and property-zone dates as Column expressions."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM' with a month 01-12; the length test rejects a trailing line break.
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_month(month: Column | str) -> Column:
    """Exactly seven characters 'yyyy-MM' with month 01-12; no trimming. NULL is invalid."""
    month = _col(month)
    return F.coalesce((F.length(month) == 7) & month.rlike(MONTH_PATTERN), F.lit(False))


def month_first_day(month: Column | str) -> Column:
    """First calendar day of a valid 'yyyy-MM' month as a date."""
    return F.make_date(F.substring(_col(month), 1, 4).cast("int"), F.substring(_col(month), 6, 2).cast("int"), F.lit(1))


def month_start_shard(month: Column | str) -> Column:
    """First day of the month as a yyyyMMdd shard name."""
    return F.date_format(month_first_day(month), "yyyyMMdd")


def month_end_shard(month: Column | str) -> Column:
    """Last day of the month (leap years respected) as a yyyyMMdd shard name."""
    return F.date_format(F.last_day(month_first_day(month)), "yyyyMMdd")


def shard_month(shard: Column | str) -> Column:
    """'yyyy-MM' month of a yyyyMMdd shard name."""
    shard = _col(shard)
    return F.concat(F.substring(shard, 1, 4), F.lit("-"), F.substring(shard, 5, 2))


def local_date(ts: Column | str, zone: str) -> Column:
    """Calendar date of an instant in ``zone``, independent of the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit(zone), _col(ts)))


def previous_month_of(ts: Column | str, zone: str) -> Column:
    """'yyyy-MM' of the calendar month before the instant's date in ``zone``."""
    return F.date_format(F.add_months(F.trunc(local_date(ts, zone), "MM"), -1), "yyyy-MM")


def day_end_instant(shard: Column | str, zone: str) -> Column:
    """The instant the day after a yyyyMMdd shard starts in ``zone`` (end of that day)."""
    d = F.date_add(F.to_date(_col(shard), "yyyyMMdd"), 1)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit(zone))


def parse_instant(value: str | datetime) -> datetime:
    """A parameter instant as an aware UTC datetime; naive values and 'Z' strings are UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def local_stamp(value: str | datetime, zone: str) -> str:
    """ISO-8601 stamp with whole seconds and the zone's offset, e.g. 2027-02-02T10:17:00+09:00."""
    return parse_instant(value).astimezone(ZoneInfo(zone)).isoformat(timespec="seconds")


def previous_month(value: str | datetime, zone: str) -> str:
    """'yyyy-MM' of the month before the instant's calendar date in ``zone``."""
    local = parse_instant(value).astimezone(ZoneInfo(zone)).date()
    year, month = (local.year, local.month - 1) if local.month > 1 else (local.year - 1, 12)
    return f"{year:04d}-{month:02d}"


def month_bounds(month: str) -> tuple[str, str]:
    """Inclusive (first, last) yyyyMMdd shard names of a valid 'yyyy-MM' month."""
    first = datetime.strptime(month, "%Y-%m").date()
    return first.strftime("%Y%m%d"), last_day_of_month(first).strftime("%Y%m%d")


def last_day_of_month(day: date) -> date:
    """The last day of the month that ``day`` lies in."""
    next_month = day.replace(day=1) + timedelta(days=31)
    return next_month - timedelta(days=next_month.day)


def check_month(month: str) -> str:
    """Reject anything but a 'yyyy-MM' month string with month 01-12."""
    import re

    if not isinstance(month, str) or len(month) != 7 or re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month) is None:
        raise ValueError(f"month must be 'yyyy-MM', got {month!r}")
    return month
