"""Joins against a lookup table when a few keys carry much of the big side.

One admin issues most order commands, one bulk buyer's e-mail is on many
orders, one best seller is on many items. A plain shuffle join sends every
row of such a key to one task.

* ``lookup_join`` broadcasts a lookup side whose rows and bytes are checked first;
* ``split_hot_join`` finds the keys holding a noticeable share of the big
  side (a bounded set), salts only their rows and copies only their lookup
  rows, and joins everything else with a plain shuffle join;
* ``salted_lookup`` spreads every key of the big side over ``buckets`` tasks
  by a deterministic salt taken from columns of the row (so a retried task
  sees the same salt) and copies each lookup row to all buckets, so every
  pair of matching rows meets exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 16


def salted_lookup(big: DataFrame, lookup: DataFrame, big_key: str, lookup_key: str,
                  salt_from: Sequence[str], how: str = "left",
                  buckets: int = DEFAULT_BUCKETS, strategy: str | None = None) -> DataFrame:
    """``big`` joined to ``lookup`` on big_key == lookup_key, spread by a salt.

    Output columns are those of ``big`` followed by those of ``lookup``
    without its key. ``strategy`` is a join hint, such as 'merge'.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(buckets)).cast("int")
    b = big.withColumn("_salt", salt)
    s = (lookup.withColumnRenamed(lookup_key, "_lookup_key")
         .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))))
    cond = (b[big_key] == s["_lookup_key"]) & (b["_salt"] == s["_salt"])
    joined = b.join(s.hint(strategy) if strategy else s, cond, how)
    return joined.drop(b["_salt"]).drop(s["_salt"]).drop("_lookup_key")


MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20


def lookup_join(big: DataFrame, lookup: DataFrame, big_key: str, lookup_key: str,
                salt_from: Sequence[str], how: str = "left",
                max_broadcast_rows: int | None = None,
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Join ``big`` to a one-row-per-key ``lookup``, broadcasting it only when its size is known small.

    The lookup side is measured first (a small job over an already reduced
    table). Up to ``max_broadcast_rows`` and ``MAX_BROADCAST_BYTES`` of values it is broadcast, so the
    big side is not shuffled at all; beyond that the join is a shuffle join in which only
    the hot keys of ``big`` are salted (``split_hot_join``).
    """
    limit = MAX_BROADCAST_ROWS if max_broadcast_rows is None else max_broadcast_rows
    width = F.octet_length(F.to_json(F.struct(*lookup.columns)))
    size = lookup.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    if size["rows"] <= limit and size["bytes"] <= MAX_BROADCAST_BYTES:
        s = lookup.withColumnRenamed(lookup_key, "_lookup_key")
        joined = big.join(F.broadcast(s), big[big_key] == s["_lookup_key"], how)
        return joined.drop("_lookup_key")
    return split_hot_join(big, lookup, big_key, lookup_key, salt_from, how, buckets=buckets)


HOT_SHARE = 0.001


def hot_keys(big: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """Key values carrying at least ``share`` of the rows of ``big``.

    There can be at most ``1 / share`` of them, which bounds the table that
    is broadcast to split the join. Counts are combined inside partitions
    before the shuffle.
    """
    counts = big.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot_key")).agg(
        F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") >= total * F.lit(share)).select("_hot_key")


def split_hot_join(big: DataFrame, lookup: DataFrame, big_key: str, lookup_key: str,
                   salt_from: Sequence[str], how: str = "inner", share: float = HOT_SHARE,
                   buckets: int = DEFAULT_BUCKETS, hot_from: DataFrame | None = None,
                   strategy: str | None = None) -> DataFrame:
    """Join ``big`` to ``lookup``, salting only the hot keys of ``big``.

    Rows of keys holding at least ``share`` of ``big`` are spread over
    ``buckets`` tasks and meet copies of just their own lookup rows; all other
    rows take a plain shuffle join. ``how`` is 'inner' or 'left'. The hot keys
    are counted on ``hot_from`` (a cheaper source of the same key column, such
    as the table ``big`` was derived from) when it is given. ``strategy`` is a
    hint for both joins: after 'merge' the rows of a key come out together.
    """
    hot = F.broadcast(hot_keys(big if hot_from is None else hot_from, big_key, share))
    big_hot = big.join(hot, F.col(big_key) == F.col("_hot_key"), "left_semi")
    big_cold = big.join(hot, F.col(big_key) == F.col("_hot_key"), "left_anti")
    look_hot = lookup.join(hot, F.col(lookup_key) == F.col("_hot_key"), "left_semi")
    look_cold = lookup.join(hot, F.col(lookup_key) == F.col("_hot_key"), "left_anti")
    s = look_cold.withColumnRenamed(lookup_key, "_lookup_key")
    cold = big_cold.join(s.hint(strategy) if strategy else s, big_cold[big_key] == s["_lookup_key"], how).drop("_lookup_key")
    warm = salted_lookup(big_hot, look_hot, big_key, lookup_key, salt_from, how, buckets, strategy)
    return cold.unionByName(warm)
