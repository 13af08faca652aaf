"""Payment method maintenance: upserts that keep the enabled flag, and on/off toggles.

The method table is small and fixed; both jobs join on the method id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_payment_methods(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """New ids are inserted; stored ids take the incoming label and keep their enabled flag."""
    inc = incoming.select(F.col("id"), F.col("label").alias("_label"), F.col("enabled").alias("_enabled"))
    joined = stored.join(inc, "id", "full")
    is_stored = F.col("label").isNotNull() | F.col("enabled").isNotNull()
    return joined.select(
        "id",
        F.coalesce(F.col("_label"), F.col("label")).alias("label"),
        F.when(is_stored, F.col("enabled")).otherwise(F.col("_enabled")).alias("enabled"))


def toggle_payment_methods(stored: DataFrame, toggles: DataFrame) -> DataFrame:
    """enabled = the toggle with the highest seq per stored method; unknown ids do nothing."""
    last = toggles.groupBy(F.col("id").alias("_tid")).agg(F.max_by("enabled", "seq").alias("_enabled"))
    joined = stored.join(last, stored["id"] == last["_tid"], "left")
    return joined.select("id", "label", F.coalesce("_enabled", "enabled").alias("enabled"))
