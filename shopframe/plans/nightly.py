"""The nightly run: every waiting feed applied to the store, and the next snapshot published.

Feeds are applied one after the other, each to the tables that the earlier ones left. A table is written once, by the last
feed that changes it; only orders are also written in between, after the checkouts. The manifest comes last, so a run that fails
half-way publishes nothing, and the published folder opens as the store of the next run.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import commands
from shopframe.plans.orders import checkout_tables, replay_tables
from shopframe.plans.publish import seal, write_tables
from shopframe.plans.store import account_change_tables, product_change_tables
from shopframe.sources.schemas import STORE_TABLES
from shopframe.sources.store import Store, table_path


def advance_store(spark: SparkSession, store: Store, feeds: Store, out_dir: str, shop_name: str = "Shop") -> str:
    """Apply checkouts, order commands, catalog changes and account changes of ``feeds``, in this order, and publish all seven tables.

    Beside them are the rejected rows of each feed with their reasons, the receipts and the outbox. Admin rights are those of the given
    profiles. The same input gives the same rows and ids.
    """
    written: list[str] = []

    def write(tables: dict[str, DataFrame]) -> None:
        write_tables(tables, out_dir)
        written.extend(tables)

    def left_so_far(**others: str) -> Store:
        paths = {name: table_path(out_dir, name) for name in written if name in STORE_TABLES}
        return store.replacing({name: spark.read.parquet(path) for name, path in (paths | others).items()})

    placed = checkout_tables(store, feeds.checkouts)
    between = f"{out_dir}/steps"
    write_tables({"shop_orders": placed.pop("shop_orders")}, between)
    write(placed)
    now = left_so_far(shop_orders=table_path(between, "shop_orders"))
    validated = commands.validate_commands(feeds.order_commands, now.shop_orders, now.profiles).persist(StorageLevel.MEMORY_AND_DISK)
    write(replay_tables(now, validated, shop_name))
    validated.unpersist()
    write(product_change_tables(left_so_far(), feeds.product_changes))
    write(account_change_tables(left_so_far(), feeds.account_changes))
    write({"payment_methods": store.payment_methods})
    seal(spark, written, out_dir)
    return out_dir


def compare_stores(before: Store, after: Store) -> DataFrame:
    """Per store table: rows before and after, and how many ids were added, removed or changed in any column.

    Rows are compared by a digest of all their columns, so only ids and digests are shuffled.
    """
    def digests(store: Store, name: str, side: str) -> DataFrame:
        rows = store.table(name)
        values = [F.col(c).cast("string").alias(c) if kind == "timestamp" else F.col(c) for c, kind in rows.dtypes]
        digest = F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))
        sides = {"old": F.lit(None).cast("binary"), "new": F.lit(None).cast("binary")} | {side: digest}
        return rows.select(F.lit(name).alias("table_name"), "id", *(x.alias(s) for s, x in sides.items()))

    both = reduce(DataFrame.unionByName, (digests(s, name, side) for name in STORE_TABLES for s, side in ((before, "old"), (after, "new"))))
    rows = both.groupBy("table_name", "id").agg(F.max("old").alias("old"), F.max("new").alias("new"), F.count("old").alias("n_old"))
    counts = rows.groupBy("table_name").agg(
        F.sum("n_old").alias("rows_before"), F.count_if(F.col("old").isNull()).alias("added"), F.count_if(F.col("new").isNull()).alias("removed"),
        F.count_if(F.col("old") != F.col("new")).alias("changed"))
    names = before.spark.createDataFrame([(name,) for name in STORE_TABLES], "table_name string")
    filled = names.join(counts, "table_name", "left").fillna(0)
    return filled.withColumn("rows_after", F.col("rows_before") + F.col("added") - F.col("removed"))
