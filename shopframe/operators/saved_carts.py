"""Carts as browsers saved them, compared with the carts that the clicks give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.operators.carts import cart_lines
from shopframe.operators.checkout import parse_cart_snapshots
from shopframe.operators.skew import split_hot_join
from shopframe.sources.store import once_per_delivery


def carts_at(events: DataFrame, moments: DataFrame) -> DataFrame:
    """Cart lines as they stood at given moments: ``moments`` has one row per moment_id with its cart_id and time ``at``.

    Returns moment_id with the columns of ``cart_lines``. Clicks made up to a moment count, in the order of their seq, late deliveries
    too, so each moment folds its own clicks; a cart with many clicks and moments is spread by the clicks' seq.
    """
    asked = moments.select(F.col("cart_id").alias("_cart"), "moment_id", "at")
    seen = split_hot_join(events, asked, "cart_id", "_cart", ["seq"], how="inner").where("ts <= at")
    return cart_lines(seen.withColumn("cart_id", F.col("moment_id"))).withColumnRenamed("cart_id", "moment_id")


def saved_cart_drift(saved: DataFrame, events: DataFrame) -> DataFrame:
    """Lines in which a checkout's saved cart differs from its clicks up to the submission, with both quantities and prices.

    A product that a saved cart lists more than once is one line: quantities are added up and the first price counts. Elements without
    a product are no lines. A checkout whose carts agree gives no row.
    """
    line = ["checkout_id", "product_id"]
    stored = (parse_cart_snapshots(saved).where("product_id IS NOT NULL").groupBy(*line)
              .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("saved_quantity"),
                   F.min_by(F.struct("price"), "position").alias("first"), F.lit(True).alias("is_saved")))
    forms = once_per_delivery(saved).select("checkout_id", "cart_id", "submitted_at")
    rebuilt = carts_at(events, forms.select(F.col("checkout_id").alias("moment_id"), "cart_id", F.col("submitted_at").alias("at"))).select(
        F.col("moment_id").alias("checkout_id"), "product_id", F.col("quantity").cast("long").alias("rebuilt_quantity"),
        F.col("price").alias("rebuilt_price"), F.lit(True).alias("is_rebuilt"))
    both = stored.join(rebuilt, line, "full").withColumn("saved_price", F.col("first.price"))
    differs = (F.col("is_saved").isNull() | F.col("is_rebuilt").isNull() | ~F.col("saved_quantity").eqNullSafe(F.col("rebuilt_quantity"))
               | ~F.col("saved_price").eqNullSafe(F.col("rebuilt_price")))
    return both.where(differs).join(forms, "checkout_id").select(
        "checkout_id", "cart_id", "product_id", "saved_quantity", "rebuilt_quantity", "saved_price", "rebuilt_price")
