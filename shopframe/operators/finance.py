"""Finance reporting over orders and the money ledger.

Revenue, refunds, cash-on-delivery deposits still to be made, payment
mismatches and revenue series. Every figure is an exact decimal sum; an empty
sum is 0. Status, type and method values compare exactly: 'Delivered' or
' shipped' are not the statuses the rules name, and unknown statuses count as
revenue because only 'cancelled' is excluded.

Orders and ledger rows are filtered by a report range each on their own
``created_at`` (see ``shopframe.functions.dates``), so a deposit made after the
range leaves its order pending inside the range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.dates import filter_range, period_key
from shopframe.sources.schemas import SUM_MONEY

COD_LABEL = "Cash on delivery"

# Reasons of the three mismatch rules, tried in this order.
REASON_DELIVERED = "Delivered but payment not paid"
REASON_CANCELLED = "Cancelled but payment paid (needs refund)"
REASON_REFUNDED = "Refunded but payment not marked refunded"


def money_sum(value: Column) -> Column:
    """Exact decimal(38,2) sum that is 0, never null, over no rows."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(SUM_MONEY)


def is_revenue(status: Column) -> Column:
    """Whether an order counts as revenue: any status except exactly 'cancelled'."""
    return ~F.coalesce(status == F.lit("cancelled"), F.lit(False))


def mismatch_reason(status: Column, payment_status: Column) -> Column:
    """The first mismatch rule an order matches, else null."""
    return (F.when((status == "delivered") & ~F.coalesce(payment_status == "paid", F.lit(False)),
                   F.lit(REASON_DELIVERED))
            .when((status == "cancelled") & F.coalesce(payment_status == "paid", F.lit(False)),
                  F.lit(REASON_CANCELLED))
            .when((status == "refunded") & ~F.coalesce(payment_status == "refunded", F.lit(False)),
                  F.lit(REASON_REFUNDED)))


def awaits_deposit(orders: DataFrame) -> DataFrame:
    """Orders whose cash-on-delivery money has been collected by the courier."""
    return orders.where((F.col("payment_method") == COD_LABEL)
                        & F.col("status").isin("shipped", "delivered"))


def gross_revenue(orders: DataFrame) -> DataFrame:
    """One row: sum of totals of orders that are not cancelled (0 over none)."""
    return orders.agg(money_sum(F.when(is_revenue(F.col("status")), F.col("total"))).alias("gross"))


def refunds_total(ledger: DataFrame) -> DataFrame:
    """One row: sum of refund amounts in the ledger (0 over none)."""
    return ledger.agg(money_sum(F.when(F.col("type") == "refund", F.col("amount"))).alias("refunds"))


def _facts(orders: DataFrame, ledger: DataFrame, pending: DataFrame | None = None) -> DataFrame:
    """Orders, ledger rows and pending orders stacked as one narrow fact stream.

    Aggregating the stack once replaces a join of several one-row aggregates:
    every partition reduces its rows to one partial row before the single
    final merge.
    """
    parts = [
        orders.select(F.lit(0).alias("src"), F.col("status"), F.col("payment_status"),
                      F.lit(None).cast("string").alias("type"), F.col("total").alias("amount")),
        ledger.select(F.lit(1).alias("src"), F.lit(None).cast("string").alias("status"),
                      F.lit(None).cast("string").alias("payment_status"), F.col("type"),
                      F.col("amount")),
    ]
    if pending is not None:
        parts.append(pending.select(F.lit(2).alias("src"), F.col("status"),
                                    F.lit(None).cast("string").alias("payment_status"),
                                    F.lit(None).cast("string").alias("type"),
                                    F.col("total").alias("amount")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def net_revenue(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row: gross revenue, refunds and their difference (may be negative)."""
    facts = _facts(orders, ledger)
    src = F.col("src")
    return (facts.agg(
        money_sum(F.when((src == 0) & is_revenue(F.col("status")), F.col("amount"))).alias("gross"),
        money_sum(F.when((src == 1) & (F.col("type") == "refund"), F.col("amount"))).alias("refunds"))
        .withColumn("net", (F.col("gross") - F.col("refunds")).cast(SUM_MONEY)))


def pending_payouts(orders: DataFrame, ledger: DataFrame, from_date=None, to_date=None,
                    tz: str = "UTC", payout_scope: str = "range") -> DataFrame:
    """Shipped or delivered cash-on-delivery orders with no payout row in range.

    With ``payout_scope='all'`` a payout at any time settles the order, not
    only one inside the range. An anti join on the order id: payouts grow with
    orders, so Spark is left to measure the payout side at run time before it
    decides to broadcast it.
    """
    in_orders = filter_range(orders, "created_at", from_date, to_date, tz)
    scope = ledger if payout_scope == "all" else filter_range(ledger, "created_at", from_date,
                                                              to_date, tz)
    payouts = scope.where(F.col("type") == "payout").select("order_id")
    candidates = awaits_deposit(in_orders)
    return (candidates.join(payouts, candidates["id"] == payouts["order_id"], "left_anti")
            .select("id", "customer_name", "status", "total", "created_at"))


def pending_payout_totals(orders: DataFrame, ledger: DataFrame, from_date=None, to_date=None,
                          tz: str = "UTC", payout_scope: str = "range") -> DataFrame:
    """One row: count and summed total of the orders awaiting a cash deposit."""
    pending = pending_payouts(orders, ledger, from_date, to_date, tz, payout_scope)
    return pending.agg(F.count(F.lit(1)).alias("pending_count"),
                       money_sum(F.col("total")).alias("pending_total"))


def payment_mismatches(orders: DataFrame, from_date=None, to_date=None, tz: str = "UTC") -> DataFrame:
    """Orders in range whose status and payment status disagree, with the reason."""
    in_orders = filter_range(orders, "created_at", from_date, to_date, tz)
    return (in_orders
            .select("id", "status", "payment_status", "total",
                    mismatch_reason(F.col("status"), F.col("payment_status")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def finance_summary(orders: DataFrame, ledger: DataFrame, from_date=None, to_date=None,
                    tz: str = "UTC", payout_scope: str = "range") -> DataFrame:
    """The one-row headline figures of the finance dashboard for a report range."""
    in_orders = filter_range(orders, "created_at", from_date, to_date, tz)
    in_ledger = filter_range(ledger, "created_at", from_date, to_date, tz)
    pending = pending_payouts(orders, ledger, from_date, to_date, tz, payout_scope)
    facts = _facts(in_orders, in_ledger, pending)
    src, status = F.col("src"), F.col("status")
    summary = facts.agg(
        F.count_if(src == 0).alias("order_count"),
        F.count_if(src == 1).alias("transaction_count"),
        money_sum(F.when((src == 0) & is_revenue(status), F.col("amount"))).alias("gross"),
        money_sum(F.when((src == 1) & (F.col("type") == "refund"), F.col("amount"))).alias("refunds"),
        F.count_if(src == 2).alias("pending_count"),
        money_sum(F.when(src == 2, F.col("amount"))).alias("pending_total"),
        F.count_if((src == 0) & mismatch_reason(status, F.col("payment_status")).isNotNull())
        .alias("mismatch_count"),
    )
    return summary.select(
        "order_count", "transaction_count", "gross", "refunds",
        (F.col("gross") - F.col("refunds")).cast(SUM_MONEY).alias("net"),
        "pending_count", "pending_total", "mismatch_count")


def revenue_by_period(orders: DataFrame, period: str = "day", from_date=None, to_date=None,
                      tz: str = "UTC") -> DataFrame:
    """Revenue per local day, Monday-keyed week or month; periods without revenue are absent."""
    in_orders = filter_range(orders, "created_at", from_date, to_date, tz)
    return (in_orders.where(is_revenue(F.col("status")))
            .groupBy(period_key("created_at", period, tz).alias("key"))
            .agg(F.sum("total").cast(SUM_MONEY).alias("total"))
            .orderBy("key"))


def revenue_by_day(orders: DataFrame, from_date=None, to_date=None, tz: str = "UTC") -> DataFrame:
    """Revenue per local day."""
    return revenue_by_period(orders, "day", from_date, to_date, tz)


def revenue_by_week(orders: DataFrame, from_date=None, to_date=None, tz: str = "UTC") -> DataFrame:
    """Revenue per local week, keyed by its Monday."""
    return revenue_by_period(orders, "week", from_date, to_date, tz)


def revenue_by_month(orders: DataFrame, from_date=None, to_date=None, tz: str = "UTC") -> DataFrame:
    """Revenue per local month."""
    return revenue_by_period(orders, "month", from_date, to_date, tz)


def revenue_share_of_peak(orders: DataFrame, period: str = "day", from_date=None, to_date=None,
                          tz: str = "UTC") -> DataFrame:
    """Each period's revenue as a percentage of the best period's.

    The window spans the whole series, which has one row per calendar period
    (its size follows the date span, not the number of orders).
    """
    series = revenue_by_period(orders, period, from_date, to_date, tz)
    peak = F.max("total").over(Window.partitionBy()).cast("double")
    share = F.when(peak == 0, F.lit(0.0)).otherwise(F.col("total").cast("double") * 100.0 / peak)
    return series.select("key", "total", share.alias("share")).orderBy("key")


def revenue_quantiles_by_month(orders: DataFrame, tz: str = "UTC", accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order totals per local month (approximate).

    ``percentile_approx`` keeps a mergeable sketch per month, so each
    partition pre-aggregates before the shuffle; rank error is 1/accuracy.
    """
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (orders.where(is_revenue(F.col("status")))
            .groupBy(period_key("created_at", "month", tz).alias("key"))
            .agg(F.count(F.lit(1)).alias("order_count"), q.alias("q"))
            .select("key", "order_count",
                    F.col("q")[0].cast("decimal(18,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(18,2)").alias("p90"),
                    F.col("q")[2].cast("decimal(18,2)").alias("p99"))
            .orderBy("key"))


def approx_distinct_buyers_by_day(orders: DataFrame, tz: str = "UTC", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyer e-mails per local day (HyperLogLog++, mergeable per partition)."""
    from shopframe.functions.text import js_trim

    buyer = F.lower(js_trim(F.col("email")))
    return (orders.groupBy(period_key("created_at", "day", tz).alias("key"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.approx_count_distinct(buyer, rsd).alias("buyers"))
            .orderBy("key"))


def search_transactions(ledger: DataFrame, from_date=None, to_date=None, tz: str = "UTC",
                        type_: str | None = None) -> DataFrame:
    """Ledger rows by their own date and by exact type, newest first (ties by id)."""
    rows = filter_range(ledger, "created_at", from_date, to_date, tz)
    if type_:
        rows = rows.where(F.col("type") == type_)
    return (rows.select("id", "order_id", "type", "amount", "method", "note", "created_at")
            .orderBy(F.col("created_at").desc(), F.col("id")))


def transaction_ledger(ledger: DataFrame, orders: DataFrame) -> DataFrame:
    """Each ledger row with the customer name of its order among all orders, or null."""
    from shopframe.operators.skew import lookup_join

    names = orders.select(F.col("id").alias("_oid"), "customer_name")
    # Broadcast when the orders are counted few; else only hot orders are salted.
    return (lookup_join(ledger, names, "order_id", "_oid", ["id"], how="left")
            .select("id", "order_id", "type", "amount", "method", "note", "created_at",
                    "customer_name"))


def order_balance_audit(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per order: money paid, refunded and deposited according to the ledger.

    The ledger is reduced to one row per order (partial aggregation before the
    shuffle) and then joined to the orders on the order id.
    """
    t = F.col("type")
    per_order = ledger.groupBy("order_id").agg(
        F.sum(F.when(t == "payment", F.col("amount"))).alias("paid"),
        F.sum(F.when(t == "refund", F.col("amount"))).alias("refunded"),
        F.sum(F.when(t == "payout", F.col("amount"))).alias("deposited"),
        F.count_if(t == "payment").alias("payment_count"),
        F.count_if(t == "refund").alias("refund_count"),
        F.count_if(t == "payout").alias("payout_count"))
    joined = orders.join(per_order, orders["id"] == per_order["order_id"], "left")

    def zero(name: str, dtype: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast(dtype).alias(name)

    return joined.select(
        "id", "status", "payment_status", "payment_method", "total",
        zero("paid", "decimal(38,2)"), zero("refunded", "decimal(38,2)"),
        zero("deposited", "decimal(38,2)"), zero("payment_count", "bigint"),
        zero("refund_count", "bigint"), zero("payout_count", "bigint"),
        (F.coalesce(F.col("refunded"), F.lit(0)) > F.col("total")).alias("over_refunded"))


# Reference SQL (DuckDB) of the reports above over the whole tables, UTC.

_MISMATCH_CASE = """CASE
  WHEN status = 'delivered' AND payment_status IS DISTINCT FROM 'paid' THEN 'Delivered but payment not paid'
  WHEN status = 'cancelled' AND payment_status = 'paid' THEN 'Cancelled but payment paid (needs refund)'
  WHEN status = 'refunded' AND payment_status IS DISTINCT FROM 'refunded' THEN 'Refunded but payment not marked refunded'
END"""

PENDING_PAYOUTS_SQL = """
SELECT o.id, o.customer_name, o.status, o.total, o.created_at AT TIME ZONE 'UTC' AS created_at
FROM shop_orders o
WHERE o.payment_method = 'Cash on delivery' AND o.status IN ('shipped', 'delivered')
  AND NOT EXISTS (SELECT 1 FROM ledger l WHERE l.type = 'payout' AND l.order_id = o.id)
"""

FINANCE_SUMMARY_SQL = f"""
WITH o AS (
  SELECT count(*) AS order_count,
         coalesce(sum(total) FILTER (WHERE status <> 'cancelled'), 0) AS gross,
         count(*) FILTER (WHERE ({_MISMATCH_CASE}) IS NOT NULL) AS mismatch_count
  FROM shop_orders),
l AS (
  SELECT count(*) AS transaction_count,
         coalesce(sum(amount) FILTER (WHERE type = 'refund'), 0) AS refunds
  FROM ledger),
p AS (SELECT count(*) AS pending_count, coalesce(sum(total), 0) AS pending_total
      FROM ({PENDING_PAYOUTS_SQL}) x)
SELECT order_count, transaction_count, gross::DECIMAL(38,2) AS gross,
       refunds::DECIMAL(38,2) AS refunds, (gross - refunds)::DECIMAL(38,2) AS net,
       pending_count, pending_total::DECIMAL(38,2) AS pending_total, mismatch_count
FROM o, l, p
"""

GROSS_REVENUE_SQL = """
SELECT coalesce(sum(total) FILTER (WHERE status <> 'cancelled'), 0)::DECIMAL(38,2) AS gross
FROM shop_orders
"""

REFUNDS_TOTAL_SQL = """
SELECT coalesce(sum(amount) FILTER (WHERE type = 'refund'), 0)::DECIMAL(38,2) AS refunds FROM ledger
"""

NET_REVENUE_SQL = f"""
SELECT g.gross, r.refunds, (g.gross - r.refunds)::DECIMAL(38,2) AS net
FROM ({GROSS_REVENUE_SQL}) g, ({REFUNDS_TOTAL_SQL}) r
"""

PENDING_PAYOUT_TOTALS_SQL = f"""
SELECT count(*) AS pending_count, coalesce(sum(total), 0)::DECIMAL(38,2) AS pending_total
FROM ({PENDING_PAYOUTS_SQL}) x
"""

PAYMENT_MISMATCHES_SQL = f"""
SELECT id, status, payment_status, total, {_MISMATCH_CASE} AS reason
FROM shop_orders WHERE ({_MISMATCH_CASE}) IS NOT NULL
"""

_PERIOD_KEYS = {
    "day": "strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%d')",
    "week": "strftime(date_trunc('week', created_at AT TIME ZONE 'UTC'), '%Y-%m-%d')",
    "month": "strftime(created_at AT TIME ZONE 'UTC', '%Y-%m')",
}


def _revenue_sql(period: str) -> str:
    return f"""
SELECT {_PERIOD_KEYS[period]} AS key, sum(total)::DECIMAL(38,2) AS total
FROM shop_orders WHERE status <> 'cancelled' GROUP BY 1 ORDER BY 1
"""


REVENUE_BY_DAY_SQL = _revenue_sql("day")
REVENUE_BY_WEEK_SQL = _revenue_sql("week")
REVENUE_BY_MONTH_SQL = _revenue_sql("month")

REVENUE_SHARE_OF_PEAK_SQL = f"""
SELECT key, total,
       CASE WHEN max(total) OVER () = 0 THEN 0.0
            ELSE total::DOUBLE * 100.0 / (max(total) OVER ())::DOUBLE END AS share
FROM ({REVENUE_BY_DAY_SQL}) s ORDER BY key
"""

SEARCH_TRANSACTIONS_SQL = """
SELECT id, order_id, type, amount, method, note, created_at AT TIME ZONE 'UTC' AS created_at
FROM ledger ORDER BY created_at DESC, id
"""

TRANSACTION_LEDGER_SQL = """
SELECT l.id, l.order_id, l.type, l.amount, l.method, l.note,
       l.created_at AT TIME ZONE 'UTC' AS created_at, o.customer_name
FROM ledger l LEFT JOIN shop_orders o ON o.id = l.order_id
"""

ORDER_BALANCE_AUDIT_SQL = """
WITH m AS (
  SELECT order_id,
         sum(amount) FILTER (WHERE type = 'payment') AS paid,
         sum(amount) FILTER (WHERE type = 'refund') AS refunded,
         sum(amount) FILTER (WHERE type = 'payout') AS deposited,
         count(*) FILTER (WHERE type = 'payment') AS payment_count,
         count(*) FILTER (WHERE type = 'refund') AS refund_count,
         count(*) FILTER (WHERE type = 'payout') AS payout_count
  FROM ledger GROUP BY order_id)
SELECT o.id, o.status, o.payment_status, o.payment_method, o.total,
       coalesce(m.paid, 0)::DECIMAL(38,2) AS paid,
       coalesce(m.refunded, 0)::DECIMAL(38,2) AS refunded,
       coalesce(m.deposited, 0)::DECIMAL(38,2) AS deposited,
       coalesce(m.payment_count, 0)::BIGINT AS payment_count,
       coalesce(m.refund_count, 0)::BIGINT AS refund_count,
       coalesce(m.payout_count, 0)::BIGINT AS payout_count,
       coalesce(m.refunded, 0) > o.total AS over_refunded
FROM shop_orders o LEFT JOIN m ON m.order_id = o.id
"""
