"""Order reads: nested items, searches, subtotals, timelines, receipts and account views.

An order's items are nested as an array sorted by item id; an order without
items gets an empty array, and items whose order is missing appear nowhere.
Ownership is exact e-mail equality (case and blanks matter); admins see every
order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopframe.functions.dates import filter_range
from shopframe.functions.text import contains_term
from shopframe.operators.paging import newest_first, number_within, page
from shopframe.sources.schemas import MONEY, SUM_MONEY

def empty_if_null(col: Column, dtype: T.DataType) -> Column:
    """The array, or an empty array of its type for null."""
    return F.coalesce(col, F.array().cast(dtype))


def nested_items(order_items: DataFrame, fields=("id", "product_id", "name", "price", "quantity"),
                 name: str = "items") -> DataFrame:
    """One row per order id with its items as an array sorted by the first field (item id)."""
    return (order_items.groupBy("order_id")
            .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name)))


def attach_items(orders: DataFrame, order_items: DataFrame, fields=("id", "product_id", "name",
                 "price", "quantity"), name: str = "items", key: str = "id", few: bool = False) -> DataFrame:
    """Orders with their items nested (sorted by item id; empty when none).

    With ``few`` orders, such as one page, only their items are grouped.
    """
    if few:
        order_items = order_items.join(orders.select(F.col(key).alias("order_id")), "order_id", "left_semi")
    nested = nested_items(order_items, fields, name)
    dtype = nested.schema[name].dataType
    joined = orders.join(nested, orders[key] == nested["order_id"], "left").drop(nested["order_id"])
    return joined.withColumn(name, empty_if_null(F.col(name), dtype))


def orders_with_items(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Every order with its columns and nested items."""
    base = orders.select("id", "customer_name", "email", "status", "payment_status",
                         "payment_method", "total", "created_at")
    return attach_items(base, order_items)


def search_orders(orders: DataFrame, order_items: DataFrame, status: str | None = None,
                  from_date=None, to_date=None, tz: str = "UTC", email: str | None = None,
                  min_amount=None, max_amount=None, start: int | None = None,
                  end: int | None = None) -> DataFrame:
    """Admin order search, newest first; the page is cut before items are nested."""
    rows = filter_range(orders, "created_at", from_date, to_date, tz)
    if status:
        rows = rows.where(F.col("status") == status)
    if email:
        rows = rows.where(contains_term(F.col("email"), email))
    if min_amount:
        rows = rows.where(F.col("total") >= F.lit(min_amount).cast(MONEY))
    if max_amount:
        rows = rows.where(F.col("total") <= F.lit(max_amount).cast(MONEY))
    found = page(rows.select("id", "email", "status", "total", "created_at"), newest_first(), start, end)
    return attach_items(found, order_items, few=end is not None).select(
        "id", "email", "status", "total", "created_at", "position", "items")


def paginate(orders: DataFrame, start: int, end: int) -> DataFrame:
    """Orders at places start..end (inclusive) of the newest-first listing."""
    return page(orders.select("id", "created_at", "total"), newest_first(), start, end)


def item_totals(order_items: DataFrame) -> DataFrame:
    """Per order id: item rows, units and exact subtotal (combined inside partitions first)."""
    return order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).cast(SUM_MONEY).alias("subtotal"))


def order_subtotals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per order: stored total, item rows, units, recomputed subtotal and whether they match."""
    sums = item_totals(order_items)
    joined = orders.select("id", "total").join(sums, F.col("id") == sums["order_id"], "left")
    subtotal = F.coalesce(F.col("subtotal"), F.lit(0).cast(SUM_MONEY)).cast(SUM_MONEY)
    return joined.select(
        "id", "total",
        F.coalesce(F.col("item_count"), F.lit(0)).cast("long").alias("item_count"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
        subtotal.alias("subtotal"), (subtotal == F.col("total")).alias("matches"))


def actor_label(profile_email: Column) -> Column:
    """E-mail of the acting profile, or 'admin' when there is none, it is unknown or has no e-mail."""
    return F.coalesce(profile_email, F.lit("admin"))


def _with_actor(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Log rows with the acting profile's e-mail.

    One admin makes most status changes, so the profile lookup is broadcast
    when the profile table is known small and salted by log id otherwise.
    """
    from shopframe.operators.skew import lookup_join

    emails = profiles.select(F.col("id").alias("_pid"), F.col("email").alias("_actor_email"))
    return (lookup_join(log, emails, "changed_by", "_pid", ["id"])
            .withColumn("actor", actor_label(F.col("_actor_email")))
            .drop("_actor_email"))


def status_timeline(log: DataFrame, profiles: DataFrame, orders: DataFrame) -> DataFrame:
    """Status changes of existing orders, newest first per order, with the actor's e-mail."""
    known = log.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    rows = _with_actor(known, profiles).select("order_id", "id", "status", "created_at", "actor")
    return (number_within(rows, ["order_id"], newest_first(), "position")
            .withColumn("position", F.col("position").cast("int")))


def order_transactions(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    """Ledger rows of existing orders, newest first and numbered within each order."""
    known = ledger.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    rows = known.select("order_id", "id", "type", "amount", "method", "note", "created_at")
    return (number_within(rows, ["order_id"], newest_first(), "position")
            .withColumn("position", F.col("position").cast("int")))


def order_detail_view(orders: DataFrame, order_items: DataFrame, log: DataFrame,
                      profiles: DataFrame, ledger: DataFrame) -> DataFrame:
    """One nested row per order: items, status history with actors, money movements."""
    history = (_with_actor(log, profiles)
               .groupBy("order_id")
               .agg(F.sort_array(F.collect_list(F.struct(
                   (-F.unix_micros("created_at")).alias("_t"), F.col("id").alias("_id"),
                   F.col("status"), F.col("created_at"), F.col("actor")))).alias("_h")))
    money = (ledger.groupBy("order_id")
             .agg(F.sort_array(F.collect_list(F.struct(
                 (-F.unix_micros("created_at")).alias("_t"), F.col("id").alias("_id"), F.col("type"),
                 F.col("amount"), F.col("method"), F.col("note"), F.col("created_at")))).alias("_m")))
    base = orders.select("id", "status", "payment_status", "total")
    out = attach_items(base, order_items)
    out = out.join(history, out["id"] == history["order_id"], "left").drop("order_id")
    out = out.join(money, out["id"] == money["order_id"], "left").drop("order_id")
    # Both lists are sorted by the negative time, then by id: newest first.
    hist = F.transform(
        F.coalesce(F.col("_h"), F.array()),
        lambda h: F.struct(h["status"].alias("status"), h["created_at"].alias("created_at"),
                           h["actor"].alias("actor")))
    txns = F.transform(
        F.coalesce(F.col("_m"), F.array()),
        lambda m: F.struct(m["type"].alias("type"), m["amount"].alias("amount"),
                           m["method"].alias("method"), m["note"].alias("note"),
                           m["created_at"].alias("created_at")))
    subtotal = F.aggregate("items", F.lit(0).cast(SUM_MONEY),
                           lambda total, i: (total + i["quantity"] * i["price"]).cast(SUM_MONEY))
    return out.select(
        "id", "status", "payment_status", "total", subtotal.alias("subtotal"),
        "items", hist.alias("history"), txns.alias("transactions"))


def receipts(requests: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Receipt of the requested order when the presented token equals the order's token.

    ``requests`` has request_id, order_id and token. Only visible orders get
    their lines nested; shipping is always free.
    """
    o = orders.select(F.col("id").alias("order_id"), F.col("token").alias("_order_token"),
                      "customer_name", "status", "payment_method", "total")
    req = requests.join(o, "order_id", "left")
    visible = F.coalesce(F.col("token") == F.col("_order_token"), F.lit(False))
    req = req.withColumn("visible", visible)
    shown = req.where("visible").select("request_id", "order_id")
    lines = (order_items.select("order_id", "id", "name", "price", "quantity",
                                (F.col("quantity") * F.col("price")).cast(SUM_MONEY).alias("line_total"))
             .join(shown.select("order_id").distinct(), "order_id", "left_semi"))
    nested = (lines.groupBy("order_id")
              .agg(F.sort_array(F.collect_list(F.struct("id", "name", "price", "quantity",
                                                        "line_total"))).alias("_lines"),
                   F.sum("line_total").cast(SUM_MONEY).alias("_subtotal")))
    out = req.join(nested, "order_id", "left")
    line_type = nested.schema["_lines"].dataType

    def when_visible(col: Column) -> Column:
        return F.when(F.col("visible"), col)

    return out.select(
        "request_id", "order_id", "visible",
        when_visible(F.col("customer_name")).alias("customer_name"),
        when_visible(F.col("status")).alias("status"),
        when_visible(F.col("payment_method")).alias("payment_method"),
        when_visible(F.col("total")).alias("total"),
        when_visible(F.coalesce(F.col("_subtotal"), F.lit(0).cast(SUM_MONEY))).cast(SUM_MONEY)
        .alias("subtotal"),
        when_visible(F.lit(0).cast(MONEY)).alias("shipping"),
        when_visible(empty_if_null(F.col("_lines"), line_type)).alias("lines"))


def recent_orders_per_user(profiles: DataFrame, orders: DataFrame, order_items: DataFrame,
                           limit: int = 20) -> DataFrame:
    """Each profile's newest orders matched by exact e-mail, with items.

    The top-k runs per e-mail on the orders alone: Spark keeps at most
    ``limit`` rows per e-mail inside every partition before the shuffle, so a
    bulk buyer's e-mail costs no more than any other. Profiles sharing an
    e-mail then take the same short list.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("email").orderBy(F.col("created_at").desc(), F.col("id").asc())
    top = (orders.select("id", "email", "total", "status", "payment_status", "payment_method",
                         "created_at")
           .withColumn("rank", F.row_number().over(w))
           .where(F.col("rank") <= limit))
    top = attach_items(top, order_items, ("id", "name", "price", "quantity"))
    top = top.withColumn("items", F.transform("items", lambda i: F.struct(
        i["name"].alias("name"), i["price"].alias("price"), i["quantity"].alias("quantity"))))
    owners = profiles.where(F.col("email").isNotNull()).select(F.col("id").alias("profile_id"), "email")
    return (owners.join(top, "email")
            .select("profile_id", F.col("id").alias("order_id"), F.col("rank").cast("int"), "total",
                    "status", "payment_status", "payment_method", "created_at", "items"))


def account_orders(profiles: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders on each signed-in user's account page, ranked newest first per user.

    Owners see their orders by exact e-mail; admins see every order, so an
    admin's rank is the order's place among all orders. Ranks are computed
    once per e-mail and once over all orders, then handed to the profiles.
    """
    cols = ["id", "email", "status", "total", "created_at"]
    base = orders.select(*cols)
    by_email = number_within(base, ["email"], newest_first(), "rank")
    owners = (profiles.where(~F.col("is_admin") & F.col("email").isNotNull())
              .select(F.col("id").alias("profile_id"), F.col("email").alias("_owner_email")))
    # The bulk buyer's e-mail is on many orders: spread those orders by id.
    from shopframe.operators.skew import split_hot_join

    owned = split_hot_join(by_email, owners, "email", "_owner_email", ["id"], how="inner",
                           hot_from=orders.select("email"))
    from shopframe.operators.paging import number_rows

    overall = number_rows(base, newest_first(), "rank", base=1)
    admins = profiles.where(F.col("is_admin")).select(F.col("id").alias("profile_id"))
    # Admins see every order: this part is admins x orders by definition.
    everything = admins.join(overall, how="cross")
    out_cols = ["profile_id", F.col("id").alias("order_id"), "status", "total", "created_at",
                F.col("rank").cast("long").alias("rank")]
    return owned.select(*out_cols).unionByName(everything.select(*out_cols))


# Reference SQL (DuckDB) of the reads above with default parameters.

_ITEMS_LIST = """coalesce((SELECT list(struct_pack(id := i.id, product_id := i.product_id, name := i.name,
                                   price := i.price, quantity := i.quantity) ORDER BY i.id)
          FROM order_items i WHERE i.order_id = o.id), [])"""

ORDERS_WITH_ITEMS_SQL = f"""
SELECT o.id, o.customer_name, o.email, o.status, o.payment_status, o.payment_method, o.total,
       o.created_at AT TIME ZONE 'UTC' AS created_at, {_ITEMS_LIST} AS items
FROM shop_orders o
"""

SEARCH_ORDERS_SQL = f"""
SELECT o.id, o.email, o.status, o.total, o.created_at AT TIME ZONE 'UTC' AS created_at,
       (row_number() OVER (ORDER BY o.created_at DESC, o.id) - 1)::BIGINT AS position,
       {_ITEMS_LIST} AS items
FROM shop_orders o
"""

PAGINATE_SQL = """
WITH n AS (SELECT id, created_at AT TIME ZONE 'UTC' AS created_at, total,
                  (row_number() OVER (ORDER BY created_at DESC, id) - 1)::BIGINT AS position
           FROM shop_orders)
SELECT * FROM n WHERE position BETWEEN 0 AND 9
"""

ORDER_SUBTOTALS_SQL = """
WITH s AS (SELECT order_id, count(*) AS n, sum(quantity) AS u, sum(quantity * price) AS st
           FROM order_items GROUP BY order_id)
SELECT o.id, o.total, coalesce(s.n, 0)::BIGINT AS item_count, coalesce(s.u, 0)::BIGINT AS units,
       coalesce(s.st, 0)::DECIMAL(38,2) AS subtotal, coalesce(s.st, 0) = o.total AS matches
FROM shop_orders o LEFT JOIN s ON s.order_id = o.id
"""

STATUS_TIMELINE_SQL = """
SELECT l.order_id, l.id, l.status, l.created_at AT TIME ZONE 'UTC' AS created_at,
       coalesce(p.email, 'admin') AS actor,
       (row_number() OVER (PARTITION BY l.order_id ORDER BY l.created_at DESC, l.id))::INT AS position
FROM order_status_log l LEFT JOIN profiles p ON p.id = l.changed_by
WHERE l.order_id IN (SELECT id FROM shop_orders)
"""

ORDER_TRANSACTIONS_SQL = """
SELECT order_id, id, type, amount, method, note, created_at AT TIME ZONE 'UTC' AS created_at,
       (row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC, id))::INT AS position
FROM ledger WHERE order_id IN (SELECT id FROM shop_orders)
"""

ACCOUNT_ORDERS_SQL = """
SELECT p.id AS profile_id, o.id AS order_id, o.status, o.total,
       o.created_at AT TIME ZONE 'UTC' AS created_at,
       (row_number() OVER (PARTITION BY p.id ORDER BY o.created_at DESC, o.id))::BIGINT AS rank
FROM profiles p JOIN shop_orders o ON p.is_admin OR (p.email IS NOT NULL AND p.email = o.email)
"""

RECENT_ORDERS_PER_USER_SQL = """
WITH r AS (
  SELECT p.id AS profile_id, o.*,
         row_number() OVER (PARTITION BY p.id ORDER BY o.created_at DESC, o.id) AS rk
  FROM profiles p JOIN shop_orders o ON p.email IS NOT NULL AND p.email = o.email)
SELECT r.profile_id, r.id AS order_id, r.rk::INT AS rank, r.total, r.status, r.payment_status,
       r.payment_method, r.created_at AT TIME ZONE 'UTC' AS created_at,
       coalesce((SELECT list(struct_pack(name := i.name, price := i.price, quantity := i.quantity)
                             ORDER BY i.id)
                 FROM order_items i WHERE i.order_id = r.id), []) AS items
FROM r WHERE r.rk <= 20
"""

ORDER_DETAIL_VIEW_SQL = f"""
SELECT o.id, o.status, o.payment_status, o.total,
       coalesce((SELECT sum(i.quantity * i.price) FROM order_items i WHERE i.order_id = o.id), 0)
         ::DECIMAL(38,2) AS subtotal,
       {_ITEMS_LIST} AS items,
       coalesce((SELECT list(struct_pack(status := l.status,
                                         created_at := l.created_at AT TIME ZONE 'UTC',
                                         actor := coalesce(p.email, 'admin'))
                             ORDER BY l.created_at DESC, l.id)
                 FROM order_status_log l LEFT JOIN profiles p ON p.id = l.changed_by
                 WHERE l.order_id = o.id), []) AS history,
       coalesce((SELECT list(struct_pack(type := t.type, amount := t.amount, method := t.method,
                                         note := t.note, created_at := t.created_at AT TIME ZONE 'UTC')
                             ORDER BY t.created_at DESC, t.id)
                 FROM ledger t WHERE t.order_id = o.id), []) AS transactions
FROM shop_orders o
"""
