"""Publishing the sales table once it agrees with the finance figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators.finance import gross_revenue, refunds_total
from shopframe.operators.sales_facts import sales_facts
from shopframe.plans.publish import published, seal, write_tables
from shopframe.sources.store import Store, table_path


def publish_sales_facts(spark: SparkSession, store: Store, out_dir: str) -> DataFrame:
    """Write the sales table and publish it if its revenue and refunds add up to those of the finance reports.

    Refunds of unknown orders have no line to stand on and are left out on both sides.
    """
    orders, ledger = store.shop_orders, store.ledger
    write_tables({"sales_facts": sales_facts(orders, store.order_items, ledger, store.products)}, out_dir)
    written = spark.read.parquet(table_path(out_dir, "sales_facts"))
    sums = written.agg(*(F.coalesce(F.sum(a), F.lit(0)) for a in ("revenue", "refunded"))).first()
    known = ledger.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    figures = gross_revenue(orders).first()[0], refunds_total(known).first()[0]
    if tuple(sums) != figures:
        raise RuntimeError(f"sales table adds up to {tuple(sums)}, the finance figures are {figures}")
    seal(spark, ["sales_facts"], out_dir)
    return published(spark, out_dir, "sales_facts")
