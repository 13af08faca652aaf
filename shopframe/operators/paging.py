"""Newest-first listings with stable positions, and pages of them.

Sorts break ties by ``id`` so that positions are stable. A page ``a..b`` is
zero-based and inclusive; pages a..b and b+1..c together equal page a..c.

Two plans, both free of a single-partition window over the whole listing:

* a page asks for at most ``b + 1`` rows, so Spark runs a top-k per partition
  (``TakeOrderedAndProject`` with an offset) and numbers the few rows left;
* an unpaged listing is range-partitioned by the sort order and written once, each partition
  counts its rows, and a row's position is the rows in earlier partitions
  (a table with one row per partition) plus its place inside its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.session import new_run_dir


def newest_first() -> list[Column]:
    """created_at descending, ties by id ascending."""
    return [F.col("created_at").desc(), F.col("id").asc()]


def _written_in_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The sorted rows with their partition ``_part`` and a number ``_row`` that rises with the order.

    They are written to the shared folder: a sort that runs twice may cut its partitions at other
    rows, and figures per partition would no longer fit.
    """
    spark = df.sparkSession
    folder = f"{new_run_dir(spark, 'numbered')}/rows"
    (df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
     .write.parquet(folder))
    return spark.read.parquet(folder)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position",
                base: int = 0) -> DataFrame:
    """Add the zero-based (plus ``base``) place of each row in ``order`` to every row."""
    tagged = _written_in_order(df, order)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    # One row per partition of the sort: a size bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    in_part = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (numbered.withColumn(name, (F.col("_off") + in_part + F.lit(base)).cast("long"))
            .drop("_part", "_row", "_off"))


TOP_K_LIMIT = 100_000


def page(df: DataFrame, order: Sequence[Column], start: int | None = None,
         end: int | None = None, name: str = "position") -> DataFrame:
    """Rows at places start..end (inclusive) of ``order``, with their place; all rows when unpaged.

    A page ending within the first ``TOP_K_LIMIT`` rows is a top-k; a page
    further out (or a very long one) is cut from the distributed numbering.
    """
    if start is None and end is None:
        return number_rows(df, order, name)
    start = max(int(start or 0), 0)
    if end is None:
        return number_rows(df, order, name).where(F.col(name) >= start)
    end = int(end)
    if end < start:
        return df.limit(0).withColumn(name, F.lit(0).cast("long"))
    if end >= TOP_K_LIMIT:
        return number_rows(df, order, name).where(F.col(name).between(start, end))
    top = df.orderBy(*order).offset(start).limit(end - start + 1)
    # At most end - start + 1 rows reach this window.
    return top.withColumn(name, (F.row_number().over(Window.orderBy(*order)) - 1 + start).cast("long"))


def page_count(match_count: Column, page_size: Column) -> Column:
    """max(1, ceil(matches / page size))."""
    return F.greatest(F.lit(1).cast("long"), F.ceil(match_count / page_size).cast("long"))


def match_counts(spark, listings) -> DataFrame:
    """Unpaged match count and page count of each listing.

    ``listings`` is a list of (name, page_size, rows). The rows of all
    listings are counted in one aggregation over their union.
    """
    stacked = None
    for name, _, df in listings:
        part = df.select(F.lit(name).alias("listing"))
        stacked = part if stacked is None else stacked.unionByName(part)
    counted = stacked.groupBy("listing").agg(F.count(F.lit(1)).alias("match_count"))
    names = spark.createDataFrame([(name, size) for name, size, _ in listings],
                                  "listing string, page_size int")
    out = names.join(counted, "listing", "left").withColumn(
        "match_count", F.coalesce(F.col("match_count"), F.lit(0)).cast("long"))
    return out.select("listing", "match_count", "page_size",
                      page_count(F.col("match_count"), F.col("page_size")).alias("page_count"))


def number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                  name: str = "position", base: int = 1) -> DataFrame:
    """Place of each row inside its group (``base`` for the first), in ``order``.

    Equal to ``row_number()`` over a window partitioned by ``group``, but a
    group holding a large share of all rows is not handled by one task: rows
    are numbered in one global sort by (group, order), which range-partitions
    a large group over many tasks, and each row subtracts the number of its
    group's first row (a per-group minimum, combined inside each partition
    before the shuffle).
    """
    keyed = number_rows(df, [*(F.col(g).asc() for g in group), *order], "_global")
    starts = keyed.groupBy(*group).agg(F.min("_global").alias("_first")).select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], "_first")
    same = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)]
    return (keyed.join(starts, same)
            .select(*df.columns,
                    (F.col("_global") - F.col("_first") + F.lit(base)).cast("long").alias(name)))


def total_before(df: DataFrame, group: Sequence[str], order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier in ``order`` (0 for the first).

    Like ``number_within``, a large group is spread over many tasks: each adds up its own part of the sorted group, and the totals of
    the parts before it (one row per group and task) are added.
    """
    sorted_rows = _written_in_order(df, [*(F.col(g).asc() for g in group), *order])
    parts = sorted_rows.groupBy(*group, "_part").agg(F.sum(value).alias("_sum"))
    earlier_parts = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], F.col("_part").alias("_of"),
                           F.sum("_sum").over(earlier_parts).alias("_carry"))
    same = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(group)]
    earlier_rows = Window.partitionBy(*group, "_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    inside = sorted_rows.withColumn("_in", F.sum(value).over(earlier_rows))
    return inside.join(carried, [*same, F.col("_part") == F.col("_of")]).select(
        *df.columns, (F.coalesce("_in", F.lit(0)) + F.coalesce("_carry", F.lit(0))).alias(name))


# Reference SQL (DuckDB) of the listing counts.

MATCH_COUNTS_SQL = """
WITH n AS (
  SELECT 'products' AS listing, count(*) AS c, 12 AS size FROM products
  UNION ALL SELECT 'orders', count(*), 10 FROM shop_orders
  UNION ALL SELECT 'users', count(*), 10 FROM profiles WHERE deleted_at IS NULL
  UNION ALL SELECT 'transactions', count(*), 15 FROM ledger)
SELECT listing, c AS match_count, size::INT AS page_size,
       greatest(1, ceil(c / size))::BIGINT AS page_count
FROM n
"""
