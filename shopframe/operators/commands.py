"""Replay of the admin order command feed: status changes, refunds and payouts.

Each command is taken once per ``seq`` (repeated deliveries are identical
rows). A command is rejected with the first reason that applies:

1. ``forbidden``: no actor, or the actor is not an admin (roles as stored);
2. ``invalid status``: a status command whose status is not one of the six;
3. ``order not found``: the order id is not in the orders table;
4. ``invalid amount``: a refund or payout with no amount or a negative one.

None of these checks depends on an earlier command (an order's total never
changes), so validation is a row-wise step after two lookups. Effects in seq
order reduce to per-order "last value by seq" aggregates: the last accepted
status, the last payment effect (delivery pays, a refund marks refunded), the
time of the last status change or refund, and the first accepted delivery.
``max_by`` / ``min_by`` are combined inside each partition before the
shuffle, so an order with many commands costs no more than any other.

Generated rows take their ids from the command (``md5`` of kind and seq) and
their times from its ``ts``, so a rerun produces identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions.text import plain_number
from shopframe.operators.access import with_admin_flag
from shopframe.operators.skew import lookup_join
from shopframe.sources.schemas import MONEY, ORDER_STATUSES
from shopframe.sources.store import once_per_delivery

AUTO_PAID_NOTE = "Auto-paid on delivery"
REFUND_METHOD = "Refund"
PAYOUT_METHOD = "Cash deposit"


def is_valid_status(status: Column) -> Column:
    """Exactly one of the six order statuses (case-sensitive); null is not valid."""
    return F.coalesce(status.isin(*ORDER_STATUSES), F.lit(False))


def payment_effect(status: Column) -> Column:
    """Payment status a status change implies: 'paid' on delivery, otherwise unchanged (null)."""
    return F.when(status == "delivered", F.lit("paid"))


def row_id(kind: str, seq: Column) -> Column:
    """Stable id of a row generated by the command with this seq."""
    return F.md5(F.concat(F.lit(kind + ":"), seq.cast("string")))


def validate_commands(commands: DataFrame, orders: DataFrame, profiles: DataFrame,
                      strict: bool = False) -> DataFrame:
    """Distinct commands with the order's fields and a ``reason`` (null when accepted).

    ``strict`` adds the admin screen's own checks on top of the store's: a
    status change to the order's current status is skipped ('unchanged
    status'), a refund must be above 0 and at most the order total, and a
    payout above 0 ('invalid amount'). The current status before a command is
    the last valid status command before it, else the stored status.
    """
    cmds = once_per_delivery(commands)
    cmds = with_admin_flag(cmds, "actor_id", profiles, ["seq"], actors=commands)
    known = orders.select(F.col("id").alias("_oid"), F.col("status").alias("stored_status"),
                          F.col("payment_status").alias("stored_payment_status"),
                          F.col("total").alias("order_total"),
                          F.col("payment_method").alias("order_method"),
                          F.col("email").alias("order_email"),
                          F.col("customer_name").alias("order_customer"),
                          F.lit(True).alias("_found"))
    # An order with very many commands is salted (or the orders broadcast when few).
    cmds = lookup_join(cmds, known, "order_id", "_oid", ["seq"], how="left")
    kind = F.col("kind")
    reason = (F.when(F.col("actor_id").isNull() | ~F.col("actor_is_admin"), F.lit("forbidden"))
              .when((kind == "status") & ~is_valid_status(F.col("status")), F.lit("invalid status"))
              .when(F.col("_found").isNull(), F.lit("order not found"))
              .when(kind.isin("refund", "payout")
                    & (F.col("amount").isNull() | (F.col("amount") < 0)), F.lit("invalid amount")))
    cmds = cmds.withColumn("reason", reason)
    if strict:
        cmds = _strict_reasons(cmds)
    return cmds.drop("_found", "actor_is_admin")


def _strict_reasons(cmds: DataFrame) -> DataFrame:
    from shopframe.operators.sequences import last_value_before

    kind, amount, total = F.col("kind"), F.col("amount"), F.col("order_total")
    valid_status = F.when(F.col("reason").isNull() & (kind == "status"), F.col("status"))
    cmds = last_value_before(cmds, ["order_id"], "seq", valid_status, "_current")
    current = F.coalesce(F.col("_current"), F.col("stored_status"))
    extra = (F.when((kind == "status") & (F.col("status") == current), F.lit("unchanged status"))
             .when((kind == "refund") & ((amount <= 0) | (amount > total)), F.lit("invalid amount"))
             .when((kind == "payout") & (amount <= 0), F.lit("invalid amount")))
    return cmds.withColumn("reason", F.coalesce(F.col("reason"), extra)).drop("_current")


def accepted(validated: DataFrame) -> DataFrame:
    """Validated commands that were accepted."""
    return validated.where(F.col("reason").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    """Validated commands that were rejected, with their reason."""
    return validated.where(F.col("reason").isNotNull()).select(
        "seq", "ts", "actor_id", "order_id", "kind", "status", "amount", "note", "reason")


def order_effects(validated: DataFrame) -> DataFrame:
    """Per order with an accepted command: last status, payment effect, times and counts."""
    ok = accepted(validated)
    kind, seq = F.col("kind"), F.col("seq")
    is_status = kind == "status"
    effect = F.when(is_status, payment_effect(F.col("status"))).when(kind == "refund", F.lit("refunded"))
    touches = is_status | (kind == "refund")
    delivered = is_status & (F.col("status") == "delivered")
    return ok.groupBy("order_id").agg(
        F.max_by(F.col("status"), F.when(is_status, seq)).alias("last_status"),
        F.max_by(F.col("ts"), F.when(is_status, seq)).alias("last_status_ts"),
        F.count_if(is_status).alias("change_count"),
        F.max_by(effect, F.when(effect.isNotNull(), seq)).alias("last_payment_effect"),
        F.max_by(F.col("ts"), F.when(touches, seq)).alias("last_touch_ts"),
        F.min(F.when(delivered, seq)).alias("first_delivery_seq"),
        F.min_by(F.col("ts"), F.when(delivered, seq)).alias("first_delivery_ts"))


def replay_orders(orders: DataFrame, validated: DataFrame) -> DataFrame:
    """Every order after the accepted commands: id, status, payment_status, updated_at."""
    eff = order_effects(validated)
    joined = orders.join(eff, orders["id"] == eff["order_id"], "left")
    return joined.select(
        "id",
        F.coalesce(F.col("last_status"), F.col("status")).alias("status"),
        F.coalesce(F.col("last_payment_effect"), F.col("payment_status")).alias("payment_status"),
        F.coalesce(F.col("last_touch_ts"), F.col("updated_at")).alias("updated_at"))


def replay_orders_full(orders: DataFrame, validated: DataFrame) -> DataFrame:
    """The orders table after the replay, all columns kept."""
    eff = order_effects(validated)
    joined = orders.join(eff, orders["id"] == eff["order_id"], "left")
    return joined.select(
        *[F.col(c) for c in orders.columns if c not in ("status", "payment_status", "updated_at")],
        F.coalesce(F.col("last_status"), F.col("status")).alias("status"),
        F.coalesce(F.col("last_payment_effect"), F.col("payment_status")).alias("payment_status"),
        F.coalesce(F.col("last_touch_ts"), F.col("updated_at")).alias("updated_at"),
    ).select(*orders.columns)


def apply_status_changes(validated: DataFrame) -> DataFrame:
    """Orders with at least one accepted status command: previous and final status."""
    ok = accepted(validated).where(F.col("kind") == "status")
    return ok.groupBy("order_id").agg(
        F.first("stored_status").alias("previous_status"),
        F.max_by("status", "seq").alias("status"),
        F.count(F.lit(1)).alias("change_count"),
        F.max_by("ts", "seq").alias("updated_at"),
    ).select(F.col("order_id").alias("id"), "previous_status", "status", "change_count", "updated_at")


def append_status_log(validated: DataFrame) -> DataFrame:
    """One new status-log row per accepted status command (repeats of a status included)."""
    ok = accepted(validated).where(F.col("kind") == "status")
    return ok.select(row_id("status", F.col("seq")).alias("id"), "seq", "order_id", "status",
                     F.col("actor_id").alias("changed_by"), F.col("ts").alias("created_at"))


def auto_payments(validated: DataFrame, ledger: DataFrame) -> DataFrame:
    """A payment of the order total for each order first delivered and not yet paid in the ledger."""
    ok = accepted(validated).where((F.col("kind") == "status") & (F.col("status") == "delivered"))
    first = ok.groupBy("order_id").agg(
        F.min("seq").alias("seq"), F.min_by("ts", "seq").alias("created_at"),
        F.first("order_total").alias("amount"), F.first("order_method").alias("method"))
    paid = ledger.where(F.col("type") == "payment").select("order_id")
    return (first.join(paid, "order_id", "left_anti")
            .select(row_id("payment", F.col("seq")).alias("id"), "order_id", "seq",
                    F.col("amount").cast(MONEY).alias("amount"), "method",
                    F.lit(AUTO_PAID_NOTE).alias("note"), "created_at"))


def _money_rows(validated: DataFrame, kind: str, method: str) -> DataFrame:
    ok = accepted(validated).where(F.col("kind") == kind)
    return ok.select(row_id(kind, F.col("seq")).alias("id"), "seq", "order_id",
                     F.col("amount").cast(MONEY).alias("amount"), F.lit(method).alias("method"),
                     "note", F.col("ts").alias("created_at"))


def record_refunds(validated: DataFrame) -> DataFrame:
    """One refund ledger row per accepted refund command."""
    return _money_rows(validated, "refund", REFUND_METHOD)


def record_payouts(validated: DataFrame) -> DataFrame:
    """One payout ledger row per accepted payout command."""
    return _money_rows(validated, "payout", PAYOUT_METHOD)


def new_ledger_rows(validated: DataFrame, ledger: DataFrame) -> DataFrame:
    """Auto-payments, refunds and payouts as ledger rows."""
    cols = ["id", "order_id", "type", "amount", "method", "note", "created_at"]
    pays = auto_payments(validated, ledger).withColumn("type", F.lit("payment")).select(*cols)
    refunds = record_refunds(validated).withColumn("type", F.lit("refund")).select(*cols)
    payouts = record_payouts(validated).withColumn("type", F.lit("payout")).select(*cols)
    return pays.unionByName(refunds).unionByName(payouts)


def status_notifications(validated: DataFrame, shop_name: str = "Shop") -> DataFrame:
    """Customer e-mail for every accepted status change; the status comes from the command."""
    ok = accepted(validated).where(F.col("kind") == "status")
    prefix = F.substring(F.col("order_id"), 1, 8)
    subject = F.format_string(f"Your {_fmt_escape(shop_name)} order #%s is now %s", prefix,
                              F.col("status"))
    body = F.concat(
        F.lit("Hi "), F.col("order_customer"), F.lit(",\n\nYour order #"), prefix,
        F.lit(" is now: "), F.col("status"), F.lit(".\n\nTotal: $"), plain_number(F.col("order_total")),
        F.lit("\nPayment: "), F.col("order_method"), F.lit("\n\nThank you,\n"), F.lit(shop_name))
    return ok.select("seq", F.col("order_email").alias("recipient"), subject.alias("subject"),
                     body.alias("body"))


def _fmt_escape(text: str) -> str:
    return text.replace("%", "%%")


# Reference SQL (DuckDB) of the replay outputs.

_ACCEPTED = """
WITH c AS (SELECT DISTINCT * FROM order_commands),
v AS (
  SELECT c.*, o.status AS stored_status, o.total AS order_total, o.payment_method AS order_method,
         o.email AS order_email, o.customer_name AS order_customer,
         CASE WHEN c.actor_id IS NULL OR NOT coalesce(p.is_admin, false) THEN 'forbidden'
              WHEN c.kind = 'status' AND (c.status IS NULL OR c.status NOT IN
                   ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'refunded'))
                THEN 'invalid status'
              WHEN o.id IS NULL THEN 'order not found'
              WHEN c.kind IN ('refund', 'payout') AND (c.amount IS NULL OR c.amount < 0)
                THEN 'invalid amount' END AS reason
  FROM c LEFT JOIN profiles p ON p.id = c.actor_id LEFT JOIN shop_orders o ON o.id = c.order_id),
a AS (SELECT * FROM v WHERE reason IS NULL)
"""

APPLY_STATUS_CHANGES_SQL = _ACCEPTED + """
SELECT order_id AS id, any_value(stored_status) AS previous_status, arg_max(status, seq) AS status,
       count(*) AS change_count, arg_max(ts, seq) AT TIME ZONE 'UTC' AS updated_at
FROM a WHERE kind = 'status' GROUP BY order_id
"""

APPEND_STATUS_LOG_SQL = _ACCEPTED + """
SELECT seq, order_id, status, actor_id AS changed_by, ts AT TIME ZONE 'UTC' AS created_at
FROM a WHERE kind = 'status'
"""

AUTO_PAYMENTS_SQL = _ACCEPTED + """
SELECT order_id, min(seq) AS seq, any_value(order_total) AS amount, any_value(order_method) AS method,
       'Auto-paid on delivery' AS note, arg_min(ts, seq) AT TIME ZONE 'UTC' AS created_at
FROM a WHERE kind = 'status' AND status = 'delivered'
  AND order_id NOT IN (SELECT order_id FROM ledger WHERE type = 'payment')
GROUP BY order_id
"""

RECORD_REFUNDS_SQL = _ACCEPTED + """
SELECT seq, order_id, amount, 'Refund' AS method, note, ts AT TIME ZONE 'UTC' AS created_at
FROM a WHERE kind = 'refund'
"""

RECORD_PAYOUTS_SQL = _ACCEPTED + """
SELECT seq, order_id, amount, 'Cash deposit' AS method, note, ts AT TIME ZONE 'UTC' AS created_at
FROM a WHERE kind = 'payout'
"""

STATUS_NOTIFICATIONS_SQL = _ACCEPTED + """
SELECT seq, order_email AS recipient,
       'Your Shop order #' || substr(order_id, 1, 8) || ' is now ' || status AS subject,
       'Hi ' || order_customer || E',\n\nYour order #' || substr(order_id, 1, 8) || ' is now: '
         || status || E'.\n\nTotal: $'
         || regexp_replace(regexp_replace(CAST(order_total AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'),
                           '\\.$', '')
         || E'\nPayment: ' || order_method || E'\n\nThank you,\nShop' AS body
FROM a WHERE kind = 'status'
"""

REPLAY_ORDER_COMMANDS_SQL = _ACCEPTED + """,
e AS (
  SELECT order_id,
         arg_max(status, seq) FILTER (WHERE kind = 'status') AS st,
         arg_max(CASE WHEN kind = 'refund' THEN 'refunded' ELSE 'paid' END, seq)
           FILTER (WHERE kind = 'refund' OR (kind = 'status' AND status = 'delivered')) AS ps,
         arg_max(ts, seq) FILTER (WHERE kind IN ('status', 'refund')) AS ut
  FROM a GROUP BY order_id)
SELECT o.id, coalesce(e.st, o.status) AS status, coalesce(e.ps, o.payment_status) AS payment_status,
       coalesce(e.ut, o.updated_at) AT TIME ZONE 'UTC' AS updated_at
FROM shop_orders o LEFT JOIN e ON e.order_id = o.id
"""
