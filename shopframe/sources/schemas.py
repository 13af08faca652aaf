"""Declared schemas of the store tables and the feeds that change them.

Tables are always read with these schemas, never with an inferred one. Money
is decimal(18,2); times are instants (TimestampType, session zone UTC); ids are
lower-case uuid strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SUM_MONEY = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in fields])


S, TS, B, I, L = T.StringType(), T.TimestampType(), T.BooleanType(), T.IntegerType(), T.LongType()
STRINGS = T.ArrayType(S, True)

PAYMENT_METHODS = _schema(("id", S, False), ("label", S, False), ("enabled", B, False))

PRODUCTS = _schema(
    ("id", S, False), ("name", S, False), ("description", S, True), ("price", MONEY, False),
    ("category", S, False), ("stock", I, False), ("images", STRINGS, False),
    ("featured", B, False), ("created_at", TS, False))

PROFILES = _schema(
    ("id", S, False), ("email", S, True), ("is_admin", B, False), ("created_at", TS, False),
    ("status", S, False), ("deleted_at", TS, True))

SHOP_ORDERS = _schema(
    ("id", S, False), ("customer_name", S, False), ("email", S, False), ("phone", S, False),
    ("address", S, False), ("payment_method", S, False), ("status", S, False),
    ("total", MONEY, False), ("token", S, False), ("created_at", TS, False),
    ("payment_status", S, False), ("updated_at", TS, False))

ORDER_ITEMS = _schema(
    ("id", S, False), ("order_id", S, False), ("product_id", S, True), ("name", S, False),
    ("price", MONEY, False), ("quantity", I, False))

LEDGER = _schema(
    ("id", S, False), ("order_id", S, False), ("type", S, False), ("amount", MONEY, False),
    ("method", S, True), ("note", S, True), ("created_at", TS, False))

ORDER_STATUS_LOG = _schema(
    ("id", S, False), ("order_id", S, False), ("status", S, False), ("changed_by", S, True),
    ("created_at", TS, False))

ORDER_COMMANDS = _schema(
    ("seq", L, False), ("ts", TS, False), ("actor_id", S, True), ("order_id", S, False),
    ("kind", S, False), ("status", S, True), ("amount", MONEY, True), ("note", S, True))

CART_EVENTS = _schema(
    ("seq", L, False), ("ts", TS, False), ("cart_id", L, False), ("kind", S, False),
    ("product_id", S, True), ("name", S, True), ("price", MONEY, True), ("image", S, True),
    ("quantity", I, True))

CHECKOUTS = _schema(
    ("checkout_id", S, False), ("submitted_at", TS, False), ("cart_id", L, False),
    ("cart_json", S, True), ("customer_name", S, False), ("email", S, False),
    ("phone", S, False), ("address", S, False), ("payment_method", S, False),
    ("order_id", S, False), ("token", S, False))

ACCOUNT_CHANGES = _schema(
    ("seq", L, False), ("ts", TS, False), ("actor_id", S, True), ("user_id", S, False),
    ("kind", S, False), ("email", S, True))

PRODUCT_CHANGES = _schema(
    ("seq", L, False), ("ts", TS, False), ("actor_id", S, False), ("kind", S, False),
    ("product_id", S, True), ("name", S, True), ("description", S, True),
    ("price_text", S, True), ("category", S, True), ("stock_text", S, True),
    ("featured", B, True), ("uploaded_urls", STRINGS, False), ("image_url", S, True),
    ("imported_url", S, True))

SAVED_CARTS = _schema(
    ("checkout_id", S, False), ("submitted_at", TS, False), ("cart_id", L, False), ("cart_json", S, True))

# The seven store tables, then the five change feeds.
STORE_TABLES = {
    "products": PRODUCTS,
    "profiles": PROFILES,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "ledger": LEDGER,
    "order_status_log": ORDER_STATUS_LOG,
    "payment_methods": PAYMENT_METHODS,
}
FEEDS = {
    "order_commands": ORDER_COMMANDS,
    "cart_events": CART_EVENTS,
    "checkouts": CHECKOUTS,
    "account_changes": ACCOUNT_CHANGES,
    "product_changes": PRODUCT_CHANGES,
}
CORE_TABLES = {**STORE_TABLES, **FEEDS}
# Saved carts only come from shop pages that report them, so a store can lack the table.
ALL_TABLES = {**CORE_TABLES, "saved_carts": SAVED_CARTS}

# Value domains checked by the store (case-sensitive).
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled", "refunded")
PAYMENT_STATUSES = ("unpaid", "paid", "refunded")
LEDGER_TYPES = ("payment", "refund", "payout")
PROFILE_STATUSES = ("active", "suspended")
