"""Bring tables written by older versions up to the current columns.

Only missing columns are added, with their defaults; existing columns and
values are kept, so a current table passes through unchanged. A fresh receipt
token is a random uuid (``uuid()``), never derived from the order id: tokens
are secrets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.sources.schemas import PROFILES, SHOP_ORDERS


def _add_missing(df: DataFrame, defaults: dict[str, Column], order: list[str]) -> DataFrame:
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    out = df.withColumns(missing) if missing else df
    return out.select(*[c for c in order if c in out.columns])


def upgrade_orders(orders: DataFrame, now: dt.datetime) -> DataFrame:
    """Orders with missing current columns added: unpaid, ``now`` as update time, a fresh token."""
    defaults = {
        "token": F.expr("uuid()"),
        "payment_status": F.lit("unpaid"),
        "updated_at": F.lit(now).cast("timestamp"),
    }
    return _add_missing(orders, defaults, [f.name for f in SHOP_ORDERS.fields])


def upgrade_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles with missing current columns added: active and not deleted."""
    defaults = {"status": F.lit("active"), "deleted_at": F.lit(None).cast("timestamp")}
    return _add_missing(profiles, defaults, [f.name for f in PROFILES.fields])
