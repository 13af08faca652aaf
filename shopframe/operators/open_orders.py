"""Orders that are still to be shipped: how many waited at the end of each day, and which ones the stock can serve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.dates import local_time
from shopframe.operators.paging import total_before
from shopframe.operators.skew import lookup_join
from shopframe.sources.schemas import SUM_MONEY

WAITING = ("pending", "processing", "shipped")
TO_PACK = ("pending", "processing")


def status_by_day(orders: DataFrame, log: DataFrame) -> DataFrame:
    """One row per order and UTC day on which its status at midnight can differ from the midnight before.

    Columns: total, day, status at the end of that day, and the status ``before`` (null on the order's first day). An order is pending
    until its first log row; one without log rows has its stored status. A day's changes are reduced to the last one first, so an order
    brings at most one entry per day to the join, however long its log is.
    """
    day = F.to_date(local_time("created_at"))
    newest = F.struct(-F.unix_micros("created_at"), "id")
    history = (log.groupBy("order_id", day.alias("day")).agg(F.min_by("status", newest).alias("status"))
               .groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct("day", "status"))).alias("history")))
    known = orders.select("id", "status", "total", day.alias("start")).join(history, F.col("id") == F.col("order_id"), "left")
    at_start = F.try_element_at(F.filter("history", lambda h: h["day"] <= F.col("start")), F.lit(-1))["status"]
    first = F.when(F.col("history").isNull(), F.col("status")).otherwise(F.coalesce(at_start, F.lit("pending")))
    later = F.filter("history", lambda h: h["day"] > F.col("start"))
    opening = F.array(F.struct(F.col("start").alias("day"), first.alias("status")))
    steps = known.select("total", F.when(F.col("history").isNull(), opening).otherwise(F.concat(opening, later)).alias("steps"))
    moves = F.transform("steps", lambda step, i: F.struct(step["day"].alias("day"), step["status"].alias("status"),
                                                          F.get("steps", i - 1)["status"].alias("before")))
    return steps.select("total", F.inline(moves))


def order_backlog(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Per UTC day from the first order to the last: orders pending, processing and shipped when it ends, and their total value.

    Only changes are counted per day, and the days' changes are added up, so the work does not grow with the time an order waits.
    """
    def change(of: Column, before: Column) -> Column:
        return F.coalesce(of, F.lit(False)).cast("int") - F.coalesce(before, F.lit(False)).cast("int")

    def waiting(name: str) -> Column:
        return F.col(name).isin(*WAITING)

    changes = status_by_day(orders, log).groupBy("day").agg(
        *(F.sum(change(F.col("status") == s, F.col("before") == s)).alias(s) for s in WAITING),
        F.sum(F.col("total").cast(SUM_MONEY) * change(waiting("status"), waiting("before"))).alias("open_total"))
    day = F.to_date(local_time("created_at"))
    days = orders.agg(F.min(day).alias("first"), F.max(day).alias("last")).select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row per day reaches this window.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(changes, "day", "left").select(
        F.date_format("day", "yyyy-MM-dd").alias("key"), *(F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in WAITING),
        F.coalesce(F.sum("open_total").over(so_far), F.lit(0)).cast(SUM_MONEY).alias("open_total"))


def allocate_stock(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Per line of a pending or processing order: the units it gets of its product's stock, and whether its order can be shipped in full.

    Stock goes to the oldest orders first (ties by order id, then item id). A line can get a part of its quantity; lines without a known
    product get nothing. Orders that are not ready keep what they got. A best seller's queue is cut into parts that are added up by many tasks.
    """
    to_pack = orders.where(F.col("status").isin(*TO_PACK)).select(F.col("id").alias("order_id"), "created_at")
    lines = order_items.select(F.col("id").alias("item_id"), "order_id", "product_id", "quantity").join(to_pack, "order_id")
    queue = total_before(lines, ["product_id"], [F.col("created_at"), F.col("order_id"), F.col("item_id")], "quantity", "before")
    stocked = lookup_join(queue, products.select(F.col("id").alias("_product"), "stock"), "product_id", "_product", ["item_id"])
    left = F.greatest(F.coalesce("stock", F.lit(0)) - F.col("before"), F.lit(0))
    given = stocked.select("item_id", "order_id", "product_id", "quantity", F.least("quantity", left).cast("int").alias("allocated"))
    ready = given.groupBy("order_id").agg(F.min(F.col("allocated") == F.col("quantity")).alias("ready"))
    return given.join(ready, "order_id").select("item_id", "order_id", "product_id", "quantity", "allocated", "ready")


ORDER_BACKLOG_SQL = """
WITH d AS (
  SELECT unnest(generate_series(min(created_at)::TIMESTAMP::DATE, max(created_at)::TIMESTAMP::DATE, INTERVAL 1 DAY))::DATE AS day FROM shop_orders),
s AS (
  SELECT day, o.total,
         CASE WHEN o.id NOT IN (SELECT order_id FROM order_status_log) THEN o.status
              ELSE coalesce((SELECT l.status FROM order_status_log l
                             WHERE l.order_id = o.id AND l.created_at::TIMESTAMP < day + INTERVAL 1 DAY
                             ORDER BY l.created_at DESC, l.id LIMIT 1), 'pending') END AS status
  FROM d JOIN shop_orders o ON o.created_at::TIMESTAMP < day + INTERVAL 1 DAY)
SELECT strftime(day, '%Y-%m-%d') AS key, count(*) FILTER (status = 'pending') AS pending,
       count(*) FILTER (status = 'processing') AS processing, count(*) FILTER (status = 'shipped') AS shipped,
       coalesce(sum(total) FILTER (status IN ('pending', 'processing', 'shipped')), 0)::DECIMAL(38,2) AS open_total
FROM s GROUP BY day
"""

ALLOCATE_STOCK_SQL = """
WITH q AS (
  SELECT i.id AS item_id, i.order_id, i.product_id, i.quantity, coalesce(p.stock, 0) AS stock,
         coalesce(sum(i.quantity) OVER (PARTITION BY i.product_id ORDER BY o.created_at, o.id, i.id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id LEFT JOIN products p ON p.id = i.product_id
  WHERE o.status IN ('pending', 'processing')),
g AS (SELECT *, greatest(least(quantity, stock - earlier), 0)::INT AS allocated FROM q)
SELECT item_id, order_id, product_id, quantity, allocated, bool_and(allocated = quantity) OVER (PARTITION BY order_id) AS ready FROM g
"""
