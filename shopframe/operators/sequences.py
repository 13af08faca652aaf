"""Per-key running state over a feed ordered by ``seq``, without one task per key.

``last_value_before`` gives every row the last non-null value of a column
among earlier rows (smaller seq) of the same key. A plain window partitioned
by the key would hand all rows of a busy key to one task. Here each key's
sequence is cut into seq ranges of ``span``:

* inside a (key, range) group a window gives the last value before the row;
  such a group holds at most ``span`` rows because seqs are distinct;
* each (key, range) is summarised by its last value, and a window over those
  summaries (one row per range the key appears in) carries the value into the
  next ranges;
* the row takes its in-range value, else the carried one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPAN = 1 << 20


def last_value_before(df: DataFrame, keys: Sequence[str], seq: str, value: Column, name: str,
                      span: int = DEFAULT_SPAN) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of an earlier row with the same keys (else null)."""
    keys = list(keys)
    d = df.withColumn("_v", value).withColumn("_range", F.floor(F.col(seq) / F.lit(span)))
    within = (Window.partitionBy(*keys, "_range").orderBy(seq)
              .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_in", F.last("_v", ignorenulls=True).over(within))
    ranges = d.groupBy(*keys, "_range").agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), F.col(seq))).alias("_last"))
    earlier = (Window.partitionBy(*keys).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = ranges.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                            F.col("_range").alias("_crange"),
                            F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    out = d.join(carried, cond + [F.col("_range") == F.col("_crange")], "left")
    return out.select(*df.columns, F.coalesce(F.col("_in"), F.col("_carry")).alias(name))


def max_before(df: DataFrame, keys: Sequence[str], seq: str, value: Column, name: str,
               span: int = DEFAULT_SPAN) -> DataFrame:
    """Add ``name``: the greatest ``value`` among earlier rows (smaller seq) with the same keys.

    Same seq-range scheme as ``last_value_before``: a bounded window inside
    each range, plus the maximum of all earlier ranges of the key.
    """
    keys = list(keys)
    d = df.withColumn("_v", value).withColumn("_range", F.floor(F.col(seq) / F.lit(span)))
    within = (Window.partitionBy(*keys, "_range").orderBy(seq)
              .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_in", F.max("_v").over(within))
    ranges = d.groupBy(*keys, "_range").agg(F.max("_v").alias("_top"))
    earlier = (Window.partitionBy(*keys).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = ranges.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                            F.col("_range").alias("_crange"),
                            F.max("_top").over(earlier).alias("_carry"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    out = d.join(carried, cond + [F.col("_range") == F.col("_crange")], "left")
    return out.select(*df.columns, F.greatest(F.col("_in"), F.col("_carry")).alias(name))


def running_sum(df: DataFrame, keys: Sequence[str], seq: str, value: Column, name: str,
                span: int = DEFAULT_SPAN) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same keys up to and including this one.

    Same seq-range scheme: a bounded window inside each range, plus the sum of
    all earlier ranges of the key.
    """
    keys = list(keys)
    d = df.withColumn("_v", value).withColumn("_range", F.floor(F.col(seq) / F.lit(span)))
    within = (Window.partitionBy(*keys, "_range").orderBy(seq)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn("_in", F.sum("_v").over(within))
    ranges = d.groupBy(*keys, "_range").agg(F.sum("_v").alias("_part"))
    earlier = (Window.partitionBy(*keys).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = ranges.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                            F.col("_range").alias("_crange"),
                            F.sum("_part").over(earlier).alias("_carry"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    out = d.join(carried, cond + [F.col("_range") == F.col("_crange")], "left")
    # Like SQL's sum: nulls are skipped, and the result is null only when every value so far is.
    both = F.coalesce(F.col("_in"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    total = F.when(F.col("_in").isNull() & F.col("_carry").isNull(), F.lit(None)).otherwise(both)
    return out.select(*df.columns, total.alias(name))
