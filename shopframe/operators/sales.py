"""Sales figures for planning: products bought together, stock to reorder, times to ship, and the way from cart to order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.dates import month_key, week_key
from shopframe.operators.checkout import cart_value, distinct_checkouts, form_errors, with_cart_lines
from shopframe.sources.schemas import SUM_MONEY

#: Products of an order that are paired with each other at a time.
PART_PRODUCTS = 200


def product_pairs(baskets: DataFrame) -> DataFrame:
    """Each pair (a < b) of products of an order, for baskets with one row per order_id and product_id.

    The products of a large order are dealt into parts. Each part is met by all products of the order in a group of
    its own, so an order with very many products is paired by many tasks.
    """
    part = F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int")
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / PART_PRODUCTS).cast("int").alias("parts"))
    sized = baskets.join(sizes, "order_id")
    left = sized.select("order_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("a"))
    right = sized.select("order_id", part.alias("part"), F.col("product_id").alias("b"))
    return left.join(right, ["order_id", "part"]).where("a < b").select("a", "b")


def also_bought(order_items: DataFrame, orders: DataFrame, products: DataFrame, n: int = 4) -> DataFrame:
    """For each product, the ``n`` products most often bought with it: product_id, other_id, rank, orders_together, score.

    The score is the number of orders with both over the number with either, so it is the same in both directions and best sellers do
    not lead every list. Cancelled orders and products no longer in the catalog do not count.
    """
    counted = orders.where("status != 'cancelled'").select(F.col("id").alias("order_id"))
    known = products.select(F.col("id").alias("product_id"))
    baskets = (order_items.select("order_id", "product_id").distinct()
               .join(counted, "order_id", "left_semi").join(known, "product_id", "left_semi"))
    together = product_pairs(baskets).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    bought = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    scored = (together.join(bought.select(F.col("product_id").alias("a"), F.col("orders").alias("a_orders")), "a")
              .join(bought.select(F.col("product_id").alias("b"), F.col("orders").alias("b_orders")), "b")
              .withColumn("score", F.col("orders_together") / (F.col("a_orders") + F.col("b_orders") - F.col("orders_together"))))
    both = scored.select(F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_id")),
                                           F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_id")))).alias("pair"),
                         "orders_together", "score")
    best = Window.partitionBy("product_id").orderBy(F.desc("score"), F.desc("orders_together"), "other_id")
    return (both.select("pair.*", "orders_together", "score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("product_id", "other_id", "rank", "orders_together", "score"))


def restock_plan(products: DataFrame, orders: DataFrame, order_items: DataFrame, days: int = 28) -> DataFrame:
    """Per product: units sold in the ``days`` before the newest order, days its stock lasts at that pace, and units to reorder."""
    newest = orders.agg(F.max("created_at")).scalar()
    recent = (orders.where((F.col("created_at") > newest - F.make_dt_interval(F.lit(days))) & (F.col("status") != "cancelled"))
              .select(F.col("id").alias("order_id")))
    sold = (order_items.where("product_id IS NOT NULL").join(recent, "order_id", "left_semi")
            .groupBy("product_id").agg(F.sum("quantity").alias("sold")))
    units = F.coalesce("sold", F.lit(0))
    return products.join(sold, F.col("id") == F.col("product_id"), "left").select(
        "id", "stock", units.alias("units_sold"), F.try_divide(F.col("stock").cast("double") * days, units).alias("days_left"),
        F.greatest(units - F.col("stock"), F.lit(0)).cast("long").alias("reorder"))


def fulfilment_times(orders: DataFrame, log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC month of the order: orders, those shipped and delivered, and the median and 90th percentile of the seconds it took.

    Quantiles come from sketches that are merged per month; their rank is off by at most one part in ``accuracy`` in each merged sketch.
    """
    first = log.where(F.col("status").isin("shipped", "delivered")).groupBy("order_id").agg(
        *(F.min(F.when(F.col("status") == status, F.col("created_at"))).alias(status) for status in ("shipped", "delivered")))

    def seconds(status: str) -> Column:
        return F.floor((F.unix_micros(status) - F.unix_micros("created_at")) / 1_000_000)

    timed = orders.select("id", "created_at").join(first, F.col("id") == F.col("order_id"), "left")
    quantiles = timed.groupBy(month_key("created_at", "UTC").alias("key")).agg(
        F.count(F.lit(1)).alias("orders"), F.count("shipped").alias("shipped"), F.count("delivered").alias("delivered"),
        *(F.percentile_approx(seconds(status), [0.5, 0.9], accuracy).alias(name) for status, name in (("shipped", "ship"), ("delivered", "deliver"))))
    return quantiles.select("key", "orders", "shipped", "delivered", *(
        F.get(name, F.lit(i)).alias(f"{name}_{p}") for name in ("ship", "deliver") for i, p in enumerate(("p50", "p90"))))


def cart_conversion(events: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Per week of a cart's first click: carts, those filled, submitted and ordered, the value ordered, and ordered carts per cart."""
    carts = events.groupBy("cart_id").agg(
        F.min("ts").alias("first_at"), F.max((F.col("kind") == "add") & F.col("product_id").isNotNull()).alias("filled"))
    forms = form_errors(with_cart_lines(distinct_checkouts(checkouts)))
    sent = forms.groupBy("cart_id").agg(F.max("valid").alias("ordered"), F.sum(F.when(F.col("valid"), cart_value())).alias("value"))
    return (carts.join(sent, "cart_id", "left").groupBy(week_key("first_at", "UTC").alias("key")).agg(
        F.count(F.lit(1)).alias("carts"), F.count_if("filled").alias("filled"), F.count("ordered").alias("submitted"),
        F.count_if("ordered").alias("ordered"), F.coalesce(F.sum("value"), F.lit(0)).cast(SUM_MONEY).alias("order_value"))
        .withColumn("conversion", F.col("ordered") / F.col("carts")))


ALSO_BOUGHT_SQL = """
WITH b AS (
  SELECT DISTINCT order_id, product_id FROM order_items
  WHERE order_id IN (SELECT id FROM shop_orders WHERE status <> 'cancelled') AND product_id IN (SELECT id FROM products)),
c AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
t AS (SELECT x.product_id, y.product_id AS other_id, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL),
s AS (SELECT t.*, orders_together / (c.n + d.n - orders_together) AS score
      FROM t JOIN c ON c.product_id = t.product_id JOIN c d ON d.product_id = t.other_id)
SELECT product_id, other_id, row_number() OVER (PARTITION BY product_id ORDER BY score DESC, orders_together DESC, other_id)::INT AS rank,
       orders_together, score
FROM s QUALIFY rank <= 4
"""

RESTOCK_PLAN_SQL = """
WITH s AS (
  SELECT product_id, sum(quantity)::BIGINT AS n FROM order_items i JOIN shop_orders o ON o.id = i.order_id
  WHERE status <> 'cancelled' AND created_at > (SELECT max(created_at) FROM shop_orders) - INTERVAL 672 HOUR GROUP BY product_id)
SELECT id, stock, coalesce(n, 0) AS units_sold, CASE WHEN n > 0 THEN stock * 28 / n END AS days_left,
       greatest(coalesce(n, 0) - stock, 0)::BIGINT AS reorder
FROM products LEFT JOIN s ON s.product_id = id
"""
