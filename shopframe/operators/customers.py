"""Customers by e-mail: what they spent, and how many come back.

Guests have no account, so a customer is an e-mail address, trimmed and in lower case. Orders that are not cancelled count
as purchases; refunds count on any order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.text import js_trim
from shopframe.sources.schemas import SUM_MONEY


def customer_key(email: str = "email") -> Column:
    """The e-mail that tells customers apart; blank ones are all ''."""
    return F.lower(js_trim(F.col(email)))


def customer_value(orders: DataFrame, ledger: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per customer: counted orders, gross, refunds, net, first and last purchase, and whether an account has the e-mail.

    Refunds are added up per order first, and orders per customer inside partitions, so a bulk buyer's orders do not meet in one task.
    """
    refunds = (ledger.where(F.col("type") == "refund").groupBy("order_id").agg(F.sum("amount").alias("refunds")))
    counted = F.col("status") != "cancelled"
    bought = orders.select("id", customer_key().alias("email"), "status", "total", "created_at")
    customers = (bought.join(refunds, bought["id"] == refunds["order_id"], "left").groupBy("email").agg(
        F.count_if(counted).alias("order_count"), F.sum(F.when(counted, F.col("total"))).alias("gross"), F.sum("refunds").alias("refunds"),
        F.min(F.when(counted, F.col("created_at"))).alias("first_order_at"), F.max(F.when(counted, F.col("created_at"))).alias("last_order_at")))
    accounts = profiles.where("deleted_at IS NULL").select(customer_key().alias("_account")).distinct()
    gross, refunded = (F.coalesce(c, F.lit(0)).cast(SUM_MONEY) for c in ("gross", "refunds"))
    return (customers.join(accounts, F.col("email") == F.col("_account"), "left")
            .select("email", "order_count", gross.alias("gross"), refunded.alias("refunds"), (gross - refunded).cast(SUM_MONEY).alias("net"),
                    "first_order_at", "last_order_at", F.col("_account").isNotNull().alias("has_account")))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers who bought again, their share of the cohort and their revenue.

    Orders are first added up per customer and month, so nothing after that grows with a customer's orders.
    """
    month = F.expr("year(created_at) * 12 + month(created_at) - 1")
    bought = orders.select(customer_key().alias("customer"), month.alias("month"), "total", "status")
    monthly = (bought.where("status != 'cancelled' AND customer != ''").groupBy("customer", "month").agg(F.sum("total").alias("total"))
               .withColumn("first", F.min("month").over(Window.partitionBy("customer"))))
    cohorts = (monthly.groupBy("first", (F.col("month") - F.col("first")).cast("int").alias("month_offset"))
               .agg(F.count(F.lit(1)).alias("customers"), F.sum("total").cast(SUM_MONEY).alias("revenue")))
    # Everyone in a cohort bought in its first month.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("customers"))).over(Window.partitionBy("first"))
    name = F.format_string("%04d-%02d", F.floor(F.col("first") / 12).cast("int"), (F.col("first") % 12 + 1).cast("int"))
    return cohorts.withColumn("cohort_size", size).select(
        name.alias("cohort"), "month_offset", "customers", "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("share"), "revenue")


CUSTOMER_VALUE_SQL = r"""
WITH o AS (
  SELECT id, status, total, created_at AT TIME ZONE 'UTC' AS created_at,
         lower(regexp_replace(email, '^[\s\p{Zs}\x{0B}\x{2028}\x{2029}\x{FEFF}]+|[\s\p{Zs}\x{0B}\x{2028}\x{2029}\x{FEFF}]+$', '', 'g')) AS email
  FROM shop_orders),
p AS (
  SELECT DISTINCT lower(regexp_replace(email, '^[\s\p{Zs}\x{0B}\x{2028}\x{2029}\x{FEFF}]+|[\s\p{Zs}\x{0B}\x{2028}\x{2029}\x{FEFF}]+$', '', 'g')) AS email
  FROM profiles WHERE deleted_at IS NULL),
r AS (SELECT o.email, sum(amount) AS refunds FROM ledger l JOIN o ON o.id = l.order_id WHERE type = 'refund' GROUP BY o.email)
SELECT o.email, count(*) FILTER (status <> 'cancelled') AS order_count,
       coalesce(sum(total) FILTER (status <> 'cancelled'), 0)::DECIMAL(38,2) AS gross,
       coalesce(any_value(r.refunds), 0)::DECIMAL(38,2) AS refunds,
       (coalesce(sum(total) FILTER (status <> 'cancelled'), 0) - coalesce(any_value(r.refunds), 0))::DECIMAL(38,2) AS net,
       min(created_at) FILTER (status <> 'cancelled') AS first_order_at,
       max(created_at) FILTER (status <> 'cancelled') AS last_order_at,
       o.email IN (SELECT email FROM p WHERE email IS NOT NULL) AS has_account
FROM o LEFT JOIN r ON r.email = o.email GROUP BY o.email
"""

CUSTOMER_RETENTION_SQL = r"""
WITH o AS (
  SELECT date_trunc('month', created_at AT TIME ZONE 'UTC') AS m, total,
         lower(regexp_replace(email, '^[\s\p{Zs}\x{0B}\x{2028}\x{2029}\x{FEFF}]+|[\s\p{Zs}\x{0B}\x{2028}\x{2029}\x{FEFF}]+$', '', 'g')) AS email
  FROM shop_orders WHERE status <> 'cancelled'),
f AS (SELECT email, min(m) AS first FROM o WHERE email <> '' GROUP BY email),
s AS (SELECT first, count(*) AS cohort_size FROM f GROUP BY first)
SELECT strftime(f.first, '%Y-%m') AS cohort, date_diff('month', f.first, o.m)::INT AS month_offset,
       count(DISTINCT o.email) AS customers, any_value(s.cohort_size) AS cohort_size,
       count(DISTINCT o.email) / any_value(s.cohort_size) AS share, sum(total)::DECIMAL(38,2) AS revenue
FROM o JOIN f ON f.email = o.email JOIN s ON s.first = f.first
GROUP BY f.first, o.m
"""
