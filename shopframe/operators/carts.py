"""Shopping carts rebuilt from the browser's cart events.

Per (cart, product), with events once per seq and in seq order: an add
appends a line of 1 or increments it (the first add fixes name, price, image
and position); setting a quantity <= 0 or null removes the line, a positive
one replaces its quantity and does nothing without a line; a clear removes
every line of the cart.

The fold needs no per-event loop and no window over a cart's events. With
``r`` the last reset of a line (the cart's last clear or the product's last
non-positive set) and ``s`` the product's last positive set:

* the line exists when some add follows ``r``; the first such add ``a``
  creates it;
* its quantity is ``q(s)`` if ``s`` follows ``a`` (else 0), plus the adds
  after both ``r`` and ``s``.

``r`` and ``s`` are per-key maxima, and ``a`` and the add count are per-key
aggregates of the adds once ``r`` and ``s`` are known: each step is combined
inside partitions before its shuffle, so a best seller or a busy cart's events
do not land in one task. Only per-line rows (one per product in a cart) are
ever grouped by cart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.operators.skew import split_hot_join
from shopframe.sources.schemas import SUM_MONEY

LINE_KEY = ["cart_id", "product_id"]


def line_bounds(events: DataFrame) -> DataFrame:
    """Per (cart, product) that was ever added: last reset, last positive set and its quantity.

    One aggregation over all events keyed by (cart, product); clears have no
    product, so their group (cart, null) carries the cart's last clear, which
    a window over the cart's aggregated keys (one row per product in the cart)
    hands to every line. Repeated deliveries do not change maxima.
    """
    kind, seq, qty = F.col("kind"), F.col("seq"), F.col("quantity")
    is_set = kind == "set_quantity"
    positive = is_set & F.coalesce(qty > 0, F.lit(False))
    keyed = events.select("cart_id", F.when(kind != "clear", F.col("product_id")).alias("product_id"),
                          "kind", "seq", "quantity")
    per_key = keyed.groupBy(*LINE_KEY).agg(
        F.max(F.when(kind == "clear", seq)).alias("clear_seq"),
        F.max(F.when(is_set & ~positive, seq)).alias("reset_seq"),
        F.max(F.when(positive, seq)).alias("set_seq"),
        F.max_by(qty, F.when(positive, seq)).alias("set_qty"),
        F.max((kind == "add").cast("int")).alias("has_add"))
    cart_clear = F.max("clear_seq").over(Window.partitionBy("cart_id"))
    return (per_key.withColumn("reset", F.greatest(cart_clear, F.col("reset_seq")))
            .where(F.col("product_id").isNotNull() & (F.col("has_add") == 1))
            .select(*LINE_KEY, "reset", "set_seq", "set_qty"))


def cart_lines(events: DataFrame) -> DataFrame:
    """Current lines: cart_id, product_id, name, price, image, quantity, position."""
    kind, seq = F.col("kind"), F.col("seq")
    adds = events.where((kind == "add") & F.col("product_id").isNotNull()).select(
        *LINE_KEY, "seq", "name", "price", "image")
    # A line with a large share of all adds is met in many tasks.
    bounds = line_bounds(events).select(F.struct(*LINE_KEY).alias("_line"), "reset", "set_seq", "set_qty")
    joined = split_hot_join(adds.withColumn("line", F.struct(*LINE_KEY)), bounds, "line", "_line", ["seq"])
    alive = F.col("reset").isNull() | (seq > F.col("reset"))
    counted = alive & (F.col("set_seq").isNull() | (seq > F.col("set_seq")))
    # One row per (line, seq) first: repeated deliveries of an add count once.
    once = joined.groupBy(*LINE_KEY, "seq").agg(
        F.first("name").alias("name"), F.first("price").alias("price"),
        F.first("image").alias("image"), F.first("reset").alias("reset"),
        F.first("set_seq").alias("set_seq"), F.first("set_qty").alias("set_qty"))
    folded = once.groupBy(*LINE_KEY).agg(
        F.min(F.when(alive, seq)).alias("created_seq"),
        F.min_by(F.struct("name", "price", "image"), F.when(alive, seq)).alias("first"),
        F.count_if(counted).alias("later_adds"),
        F.first("set_seq").alias("set_seq"), F.first("set_qty").alias("set_qty"))
    live = folded.where(F.col("created_seq").isNotNull())
    base = F.when(F.col("set_seq") > F.col("created_seq"), F.col("set_qty")).otherwise(F.lit(0))
    # A cart has at most one line per product, so this window is bounded by the catalog.
    position = F.row_number().over(Window.partitionBy("cart_id").orderBy("created_seq"))
    return live.select(*LINE_KEY, F.col("first.name").alias("name"),
                       F.col("first.price").alias("price"), F.col("first.image").alias("image"),
                       (base + F.col("later_adds")).cast("int").alias("quantity"),
                       position.cast("int").alias("position"))


def cart_totals(events: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Per cart seen in the events: lines, units and exact subtotal (0 for an empty cart)."""
    lines = cart_lines(events) if lines is None else lines
    sums = lines.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("subtotal"))
    carts = events.groupBy("cart_id").agg(F.count(F.lit(1)).alias("_events"))
    return (carts.join(sums, "cart_id", "left")
            .select("cart_id",
                    F.coalesce(F.col("line_count"), F.lit(0)).cast("int").alias("line_count"),
                    F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
                    F.coalesce(F.col("subtotal"), F.lit(0)).cast(SUM_MONEY).alias("subtotal")))


def carts_with_lines(events: DataFrame) -> DataFrame:
    """Per cart: totals and the lines as structs sorted by position."""
    lines = cart_lines(events)
    totals = cart_totals(events, lines)
    nested = lines.groupBy("cart_id").agg(F.sort_array(F.collect_list(F.struct(
        "position", "product_id", "name", "price", "image", "quantity"))).alias("_l"))
    out = totals.join(nested, "cart_id", "left")
    entries = F.transform(F.coalesce(F.col("_l"), F.array()), lambda x: F.struct(
        x["product_id"].alias("product_id"), x["name"].alias("name"), x["price"].alias("price"),
        x["image"].alias("image"), x["quantity"].alias("quantity")))
    return out.select("cart_id", "line_count", "units", "subtotal", entries.alias("lines"))


def stale_carts(events: DataFrame, idle_days: int = 30) -> DataFrame:
    """Carts with lines left whose last event is more than ``idle_days`` before the feed's newest event.

    The newest event time is one global maximum (combined inside partitions);
    each cart's last event time is a per-cart maximum.
    """
    newest = events.agg(F.max("ts").alias("_newest"))
    last = events.groupBy("cart_id").agg(F.max("ts").alias("last_event_at"))
    totals = cart_totals(events).where(F.col("line_count") > 0)
    idle = (F.unix_micros(F.col("_newest")) - F.unix_micros(F.col("last_event_at"))) / F.lit(86_400_000_000.0)
    # ``newest`` is a single row.
    joined = totals.join(last, "cart_id").crossJoin(F.broadcast(newest))
    return (joined.where(idle > idle_days).withColumn("idle_days", F.round(idle, 3))
            .select("cart_id", "last_event_at", "idle_days", "line_count", "units", "subtotal"))
