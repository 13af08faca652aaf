"""The sales table: every order's total and refunds spread over its lines, to the cent."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.dates import local_time
from shopframe.operators.paging import number_within
from shopframe.operators.skew import lookup_join
from shopframe.sources.schemas import SUM_MONEY

AMOUNTS = ("revenue", "refunded")
#: Orders with more lines are ranked by a distributed sort instead of a window per order.
LARGE_ORDER = 10_000


def _cents(money: Column) -> Column:
    return (money * 100).cast("decimal(20,0)")


def _most_lost(amount: str) -> list[Column]:
    return [F.col(f"{amount}_rest").desc(), F.col("item_id").asc()]


def spread_over_lines(lines: DataFrame, sizes: DataFrame, large_order: int = LARGE_ORDER) -> DataFrame:
    """Replace the order's whole ``revenue`` and ``refunded`` (in cents) by each line's part of them.

    ``lines`` has order_id, item_id, the line's ``weight``, and its order's sum of weights and number of lines (``weights``, ``lines``);
    ``sizes`` has the number of lines per order. Parts are rounded down; the cents left over go one each to the lines that lost most, ties by item_id.
    """
    def exact(amount: str) -> Column:
        return F.col(amount) * F.col("weight")

    rests = lines.withColumns({f"{a}_rest": F.pmod(exact(a), F.col("weights")) for a in AMOUNTS})
    parts = rests.withColumns({f"{a}_part": ((exact(a) - F.col(f"{a}_rest")) / F.col("weights")).cast("decimal(20,0)") for a in AMOUNTS})
    order = Window.partitionBy("order_id")
    ranked = parts.where(F.col("lines") <= large_order).withColumns(
        {f"{a}_given": F.sum(f"{a}_part").over(order) for a in AMOUNTS}
        | {f"{a}_place": F.row_number().over(order.orderBy(*_most_lost(a))).cast("long") for a in AMOUNTS})
    if not sizes.where(F.col("lines") > large_order).isEmpty():
        large = parts.where(F.col("lines") > large_order)
        given = large.groupBy("order_id").agg(*(F.sum(f"{a}_part").alias(f"{a}_given") for a in AMOUNTS))
        ranked = ranked.unionByName(reduce(lambda rows, a: number_within(rows, ["order_id"], _most_lost(a), f"{a}_place"), AMOUNTS,
                                           large.join(given, "order_id")))
    return ranked.withColumns({a: F.col(f"{a}_part") + (F.col(f"{a}_place") <= F.col(a) - F.col(f"{a}_given")).cast("int") for a in AMOUNTS})


def sales_facts(orders: DataFrame, order_items: DataFrame, ledger: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order line with its UTC day, product, category, quantity and its part of the order's revenue and refunds.

    Parts are in proportion to quantity times price, or equal when these add up to 0. Cancelled orders have no revenue but keep their
    refunds. An order without lines is one row without a product, so the sums equal the finance figures.
    """
    refunds = ledger.where("type = 'refund'").groupBy("order_id").agg(F.sum("amount").alias("refunds"))
    revenue = F.when(F.col("status") == "cancelled", F.lit(0)).otherwise(_cents(F.col("total")))
    wholes = orders.join(refunds, F.col("id") == F.col("order_id"), "left").select(
        F.col("id").alias("order_id"), F.to_date(local_time("created_at")).alias("day"), revenue.cast("decimal(18,0)").alias("revenue"),
        F.coalesce(_cents(F.col("refunds")), F.lit(0)).cast("decimal(18,0)").alias("refunded"))
    items = order_items.select("order_id", F.col("id").alias("item_id"), "product_id", "quantity",
                               _cents(F.col("price") * F.col("quantity")).alias("worth"))
    sizes = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("worth").alias("worths"))
    categories = products.select(F.col("id").alias("_product"), "category")
    known = lookup_join(items, categories, "product_id", "_product", ["item_id"])
    worthless = F.coalesce("worths", F.lit(0)) == 0
    lines = (wholes.join(sizes, "order_id", "left").withColumn("lines", F.coalesce("lines", F.lit(1))).join(known, "order_id", "left")
             .withColumn("weight", F.when(worthless, F.lit(1)).otherwise(F.col("worth")).cast("decimal(20,0)"))
             .withColumn("weights", F.when(worthless, F.col("lines")).otherwise(F.col("worths")).cast("decimal(20,0)")))
    return spread_over_lines(lines, sizes).select(
        "order_id", "item_id", "day", "product_id", "category", F.coalesce("quantity", F.lit(0)).alias("quantity"),
        *((F.col(a) / 100).cast(SUM_MONEY).alias(a) for a in AMOUNTS))


SALES_FACTS_SQL = """
WITH r AS (SELECT order_id, sum(amount) AS refunds FROM ledger WHERE type = 'refund' GROUP BY order_id),
l AS (
  SELECT o.id AS order_id, i.id AS item_id, (o.created_at::TIMESTAMP)::DATE AS day, i.product_id, p.category, coalesce(i.quantity, 0) AS quantity,
         (CASE WHEN o.status = 'cancelled' THEN 0 ELSE o.total END * 100)::HUGEINT AS a, (coalesce(refunds, 0) * 100)::HUGEINT AS b,
         coalesce((i.quantity * i.price * 100)::HUGEINT, 0) AS worth, sum(worth) OVER (PARTITION BY o.id)::HUGEINT AS worths,
         CASE WHEN worths = 0 THEN 1 ELSE worth END AS w, CASE WHEN worths = 0 THEN count(*) OVER (PARTITION BY o.id) ELSE worths END AS ws
  FROM shop_orders o LEFT JOIN order_items i ON i.order_id = o.id LEFT JOIN products p ON p.id = i.product_id LEFT JOIN r ON r.order_id = o.id),
s AS (
  SELECT *, a * w // ws AS a1, b * w // ws AS b1,
         row_number() OVER (PARTITION BY order_id ORDER BY a * w % ws DESC, item_id) AS an,
         row_number() OVER (PARTITION BY order_id ORDER BY b * w % ws DESC, item_id) AS bn FROM l)
SELECT order_id, item_id, day, product_id, category, quantity,
       ((a1 + (an <= a - sum(a1) OVER (PARTITION BY order_id))::INT)::DECIMAL(36,0) * 0.01)::DECIMAL(38,2) AS revenue,
       ((b1 + (bn <= b - sum(b1) OVER (PARTITION BY order_id))::INT)::DECIMAL(36,0) * 0.01)::DECIMAL(38,2) AS refunded
FROM s
"""
