"""Date-range filters and period keys.

A report range follows the admin screens: ``from_date`` starts at 00:00 UTC,
``to_date`` ends at 23:59:59.000 in the report's zone and is inclusive, so the
rest of that last second is outside. Either bound may be missing. Both bounds
fold to timestamp literals, so Parquet receives them as pushed filters.

Period keys bucket an instant by its local calendar day, the Monday of its
local week, or its local month, in an explicit zone independent of the
session zone.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Partition column of month-partitioned tables: the UTC month of created_at.
MONTH_COLUMN = "created_month"


def _as_date(value) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def range_start(from_date) -> Column | None:
    """First instant of a report range: from_date at 00:00 UTC (null when missing)."""
    d = _as_date(from_date)
    if d is None:
        return None
    return F.make_timestamp(F.lit(d.year), F.lit(d.month), F.lit(d.day),
                            F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def range_end(to_date, tz: str = "UTC") -> Column | None:
    """Last instant of a report range: to_date at 23:59:59.000 in ``tz`` (null when missing)."""
    d = _as_date(to_date)
    if d is None:
        return None
    return F.make_timestamp(F.lit(d.year), F.lit(d.month), F.lit(d.day),
                            F.lit(23), F.lit(59), F.lit(59), F.lit(tz))


def in_range(ts: Column | str, from_date=None, to_date=None, tz: str = "UTC") -> Column:
    """Whether ``ts`` lies in the report range; always true when both bounds are missing."""
    col = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    start, end = range_start(from_date), range_end(to_date, tz)
    if start is not None:
        cond = cond & (col >= start)
    if end is not None:
        cond = cond & (col <= end)
    return cond


def month_bounds(from_date=None, to_date=None, tz: str = "UTC") -> tuple[str | None, str | None]:
    """UTC months (yyyy-MM) of the first and last instant of the report range."""
    start, end = _as_date(from_date), _as_date(to_date)
    first = start.strftime("%Y-%m") if start is not None else None
    last = None
    if end is not None:
        local_end = dt.datetime(end.year, end.month, end.day, 23, 59, 59, tzinfo=ZoneInfo(tz))
        last = local_end.astimezone(dt.timezone.utc).strftime("%Y-%m")
    return first, last


def filter_range(df, ts: str, from_date=None, to_date=None, tz: str = "UTC"):
    """Apply the report range to ``df``; returns ``df`` unchanged when unbounded.

    On a month-partitioned table the range also bounds the month column, so
    the months outside the range are not read.
    """
    if _as_date(from_date) is None and _as_date(to_date) is None:
        return df
    out = df.where(in_range(ts, from_date, to_date, tz))
    if ts == "created_at" and MONTH_COLUMN in df.columns:
        first, last = month_bounds(from_date, to_date, tz)
        if first is not None:
            out = out.where(F.col(MONTH_COLUMN) >= first)
        if last is not None:
            out = out.where(F.col(MONTH_COLUMN) <= last)
    return out


def local_time(ts: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock time of an instant in ``tz`` as timestamp_ntz (session zone independent)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(None, F.lit(tz), col.cast("timestamp_ntz"))


def day_key(ts: Column | str, tz: str = "UTC") -> Column:
    """Local calendar day of an instant in ``tz``, as yyyy-MM-dd."""
    return F.date_format(local_time(ts, tz), "yyyy-MM-dd")


def week_key(ts: Column | str, tz: str = "UTC") -> Column:
    """Date of the Monday on or before the local day, as yyyy-MM-dd."""
    return F.date_format(F.date_trunc("week", local_time(ts, tz)), "yyyy-MM-dd")


def month_key(ts: Column | str, tz: str = "UTC") -> Column:
    """Local month of an instant in ``tz``, as yyyy-MM."""
    return F.date_format(local_time(ts, tz), "yyyy-MM")


def period_key(ts: Column | str, period: str = "day", tz: str = "UTC") -> Column:
    """Bucket key for 'day', 'week' or 'month'; any other period means day."""
    if period == "month":
        return month_key(ts, tz)
    if period == "week":
        return week_key(ts, tz)
    return day_key(ts, tz)


def utc_date_text(ts: Column | str) -> Column:
    """UTC calendar day of an instant, as yyyy-MM-dd."""
    return day_key(ts, "UTC")
