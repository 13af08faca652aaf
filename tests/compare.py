"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


def normalize(value):
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def as_rows(rows) -> list:
    return sorted((normalize(tuple(r)) for r in rows), key=repr)


def assert_same_rows(spark_rows, duck_rows):
    left, right = as_rows(spark_rows), as_rows(duck_rows)
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"\n{a}\n!=\n{b}"
