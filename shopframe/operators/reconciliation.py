"""Money reconciliation reports over the ledger, the orders and the status log.

* ``refund_exposure_by_month``: refunds per local month of the refund, with
  the part paid on cancelled orders (never counted as revenue) and on orders
  missing from the orders table.
* ``cod_deposit_lag``: for cash-on-delivery orders that were delivered and
  deposited, the time from the first delivery in the status log to the first
  payout in the ledger.

Both reduce the ledger and the log per order or per month before joining, so
a hot order or a busy month is combined inside partitions first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.functions.dates import period_key
from shopframe.operators.finance import COD_LABEL
from shopframe.sources.schemas import SUM_MONEY


def refund_exposure_by_month(ledger: DataFrame, orders: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per month: refund rows, refunded amount, the part on cancelled and on missing orders,
    and the number of distinct orders refunded."""
    refunds = ledger.where(F.col("type") == "refund").select(
        "order_id", "amount", period_key("created_at", "month", tz).alias("key"))
    status = orders.select(F.col("id").alias("order_id"), F.col("status").alias("_status"))
    per_order = (refunds.groupBy("key", "order_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
                 .join(status, "order_id", "left"))
    return (per_order.groupBy("key").agg(
        F.sum("n").cast("long").alias("refund_count"),
        F.sum("amount").cast(SUM_MONEY).alias("refunded"),
        F.coalesce(F.sum(F.when(F.col("_status") == "cancelled", F.col("amount"))), F.lit(0))
        .cast(SUM_MONEY).alias("on_cancelled"),
        F.coalesce(F.sum(F.when(F.col("_status").isNull(), F.col("amount"))), F.lit(0))
        .cast(SUM_MONEY).alias("on_missing"),
        F.count(F.lit(1)).alias("orders_refunded"))
        .orderBy("key"))


def cod_deposit_lag(orders: DataFrame, log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per delivered and deposited cash-on-delivery order: first delivery, first payout, lag in hours."""
    delivered = (log.where(F.col("status") == "delivered").groupBy("order_id")
                 .agg(F.min("created_at").alias("delivered_at")))
    deposited = (ledger.where(F.col("type") == "payout").groupBy("order_id")
                 .agg(F.min("created_at").alias("deposited_at")))
    cod = orders.where(F.col("payment_method") == COD_LABEL).select(F.col("id").alias("order_id"))
    both = cod.join(delivered, "order_id").join(deposited, "order_id")
    lag = (F.unix_micros("deposited_at") - F.unix_micros("delivered_at")) / F.lit(3_600_000_000.0)
    return both.select(F.col("order_id").alias("id"), "delivered_at", "deposited_at",
                       F.round(lag, 3).alias("lag_hours"))


# Reference SQL (DuckDB) of the two reports.

REFUND_EXPOSURE_BY_MONTH_SQL = """
WITH r AS (
  SELECT strftime(l.created_at AT TIME ZONE 'UTC', '%Y-%m') AS key, l.order_id, l.amount, o.status,
         o.id IS NULL AS missing
  FROM ledger l LEFT JOIN shop_orders o ON o.id = l.order_id WHERE l.type = 'refund')
SELECT key, count(*) AS refund_count, sum(amount)::DECIMAL(38,2) AS refunded,
       coalesce(sum(amount) FILTER (WHERE status = 'cancelled'), 0)::DECIMAL(38,2) AS on_cancelled,
       coalesce(sum(amount) FILTER (WHERE missing), 0)::DECIMAL(38,2) AS on_missing,
       count(DISTINCT order_id) AS orders_refunded
FROM r GROUP BY key ORDER BY key
"""

COD_DEPOSIT_LAG_SQL = """
WITH d AS (SELECT order_id, min(created_at) AS delivered_at FROM order_status_log
           WHERE status = 'delivered' GROUP BY order_id),
p AS (SELECT order_id, min(created_at) AS deposited_at FROM ledger WHERE type = 'payout' GROUP BY order_id)
SELECT o.id, d.delivered_at AT TIME ZONE 'UTC' AS delivered_at, p.deposited_at AT TIME ZONE 'UTC' AS deposited_at,
       round((epoch_us(p.deposited_at) - epoch_us(d.delivered_at)) / 3600000000.0, 3) AS lag_hours
FROM shop_orders o JOIN d ON d.order_id = o.id JOIN p ON p.order_id = o.id
WHERE o.payment_method = 'Cash on delivery'
"""


def refund_cap_breaches(validated: DataFrame) -> DataFrame:
    """Orders whose accepted refunds add up to more than the order total.

    One row per such order: total, the refunded sum, the number of refunds and
    the seq of the refund that first took the running sum above the total.
    The running sum per order uses seq ranges, so an order with a very long
    refund history is not one task.
    """
    from shopframe.operators.sequences import running_sum

    refunds = validated.where(F.col("reason").isNull() & (F.col("kind") == "refund")).select(
        "order_id", "seq", "amount", F.col("order_total").alias("total"))
    summed = running_sum(refunds, ["order_id"], "seq", F.col("amount"), "refunded_so_far")
    crossed = F.col("refunded_so_far") > F.col("total")
    return (summed.groupBy("order_id").agg(
        F.first("total").alias("total"),
        F.sum("amount").cast(SUM_MONEY).alias("refunded"),
        F.count(F.lit(1)).alias("refund_count"),
        F.min(F.when(crossed, F.col("seq"))).alias("crossing_seq"))
        .where(F.col("crossing_seq").isNotNull())
        .select("order_id", "total", "refunded", "refund_count", "crossing_seq"))


def payment_method_mix_by_month(orders: DataFrame, methods: DataFrame, tz: str = "UTC") -> DataFrame:
    """Orders and revenue per stored payment method label and local month.

    ``known`` tells whether some payment method carries exactly that label
    (labels such as 'COD' or 'cash on delivery' carry none). Revenue excludes
    cancelled orders, as everywhere else.
    """
    from shopframe.operators.finance import is_revenue

    labels = methods.select(F.col("label").alias("_label")).distinct().withColumn("_known", F.lit(True))
    per_month = orders.groupBy(period_key("created_at", "month", tz).alias("key"),
                               F.col("payment_method")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum(F.when(is_revenue(F.col("status")), F.col("total"))), F.lit(0))
        .cast(SUM_MONEY).alias("revenue"))
    # The method table is small and fixed.
    return (per_month.join(F.broadcast(labels), F.col("payment_method") == F.col("_label"), "left")
            .select("key", "payment_method", "order_count", "revenue",
                    F.coalesce(F.col("_known"), F.lit(False)).alias("known"))
            .orderBy("key", "payment_method"))


REFUND_CAP_BREACHES_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_commands),
a AS (
  SELECT c.seq, c.order_id, c.amount, o.total
  FROM c JOIN profiles p ON p.id = c.actor_id AND p.is_admin
         JOIN shop_orders o ON o.id = c.order_id
  WHERE c.kind = 'refund' AND c.amount IS NOT NULL AND c.amount >= 0),
r AS (SELECT a.*, sum(amount) OVER (PARTITION BY order_id ORDER BY seq) AS so_far FROM a)
SELECT order_id, any_value(total) AS total, sum(amount)::DECIMAL(38,2) AS refunded,
       count(*) AS refund_count, min(seq) FILTER (WHERE so_far > total) AS crossing_seq
FROM r GROUP BY order_id HAVING min(seq) FILTER (WHERE so_far > total) IS NOT NULL
"""

PAYMENT_METHOD_MIX_BY_MONTH_SQL = """
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS key, payment_method,
       count(*) AS order_count,
       coalesce(sum(total) FILTER (WHERE status <> 'cancelled'), 0)::DECIMAL(38,2) AS revenue,
       payment_method IN (SELECT label FROM payment_methods) AS known
FROM shop_orders GROUP BY 1, 2 ORDER BY 1, 2
"""
