"""Who may read and write what: admin flags, order visibility and write authorization.

A caller is an admin when a profile with the caller's id has ``is_admin``
true; no profile means not an admin, and suspension or soft deletion changes
nothing. A caller reads an order when they are an admin, present the order's
receipt token, or have a profile e-mail exactly equal to the order's.

These rules compute entitlements over whole tables; they are not a security
boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.operators.skew import lookup_join, split_hot_join

ACTOR_FEEDS = ("order_commands", "account_changes", "product_changes")


def admin_lookup(profiles: DataFrame) -> DataFrame:
    """(id, is_admin) with one row per profile id."""
    return profiles.groupBy("id").agg(F.max(F.col("is_admin").cast("int")).alias("_adm")) \
        .select("id", (F.col("_adm") == 1).alias("is_admin"))


def with_admin_flag(rows: DataFrame, actor_col: str, profiles: DataFrame, salt_from,
                    name: str = "actor_is_admin", actors: DataFrame | None = None) -> DataFrame:
    """Add whether each row's actor is an admin.

    The flags are reduced to one row per distinct actor first (the busiest
    admin collapses inside each partition), taken from ``actors`` (the raw
    feed's actor column, so counting the flags before the join costs one
    column scan and no de-duplication) or from ``rows``. The flags are joined
    back: broadcast when the number of actors is known small, else salted so
    the busiest actor's rows spread over several tasks.
    """
    source = rows if actors is None else actors
    flags = (source.select(F.col(actor_col).alias("_actor")).where(F.col("_actor").isNotNull())
             .distinct()
             .join(admin_lookup(profiles), F.col("_actor") == F.col("id"), "left")
             .select("_actor", F.coalesce(F.col("is_admin"), F.lit(False)).alias(name)))
    joined = lookup_join(rows, flags, actor_col, "_actor", salt_from)
    return joined.withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def admin_flags(feeds: dict[str, DataFrame], profiles: DataFrame) -> DataFrame:
    """Per distinct non-null actor of the change feeds: has_profile and is_admin."""
    actors = None
    for name in ACTOR_FEEDS:
        part = feeds[name].select(F.col("actor_id").alias("caller_id")).where(F.col("caller_id").isNotNull())
        actors = part if actors is None else actors.unionByName(part)
    callers = actors.distinct()
    known = admin_lookup(profiles).withColumnRenamed("id", "caller_id").withColumn("_has", F.lit(True))
    return (callers.join(known, "caller_id", "left")
            .select("caller_id", F.coalesce(F.col("_has"), F.lit(False)).alias("has_profile"),
                    F.coalesce(F.col("is_admin"), F.lit(False)).alias("is_admin")))


def authorize_commands(feeds: dict[str, DataFrame], profiles: DataFrame) -> DataFrame:
    """For each distinct (feed, seq) write request: whether its actor may make it."""
    requests = None
    for name in ACTOR_FEEDS:
        df = feeds[name]
        signup = (F.col("kind") == "signup") if name == "account_changes" else F.lit(False)
        part = (df.select(F.lit(name).alias("feed"), "seq", "actor_id", signup.alias("_self"))
                .distinct())
        requests = part if requests is None else requests.unionByName(part)
    actors = None
    for name in ACTOR_FEEDS:
        part = feeds[name].select("actor_id")
        actors = part if actors is None else actors.unionByName(part)
    flagged = with_admin_flag(requests, "actor_id", profiles, ["feed", "seq"], actors=actors)
    allowed = F.col("_self") | F.col("actor_is_admin")
    return flagged.select("feed", "seq", "actor_id", allowed.alias("allowed"),
                          F.when(~allowed, F.lit("forbidden")).alias("reason"))


def caller_flags(callers: DataFrame, profiles: DataFrame) -> DataFrame:
    """callers (caller_id, user_id?, token?) with is_admin and the profile e-mail."""
    prof = (profiles.select(F.col("id").alias("user_id"), F.col("email").alias("caller_email"),
                            F.col("is_admin").alias("_adm")))
    return (callers.join(prof, "user_id", "left")
            .withColumn("is_admin", F.coalesce(F.col("_adm"), F.lit(False))).drop("_adm"))


def visible_orders(callers: DataFrame, profiles: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (caller_id, order_id) pairs allowed by the three read rules.

    Each rule is its own equi-join and the results are unioned; an OR of the
    three would plan as a nested loop. The admin rule pairs every admin with
    every order, which is the definition of the result.
    """
    c = caller_flags(callers, profiles)
    o = orders.select(F.col("id").alias("order_id"), F.col("email").alias("order_email"),
                      F.col("token").alias("order_token"))
    admins = c.where("is_admin").select("caller_id").distinct()
    by_admin = admins.crossJoin(o.select("order_id"))
    c = c.join(admins, "caller_id", "left_anti")
    holders = c.where(F.col("token").isNotNull()).select("caller_id", "token")
    by_token = holders.join(o, holders["token"] == o["order_token"]).select("caller_id", "order_id")
    owners = c.where(F.col("caller_email").isNotNull()).select("caller_id", "caller_email")
    # The order side is skewed by the bulk buyer's e-mail; spread it by order id.
    by_email = split_hot_join(o.select("order_id", "order_email"), owners, "order_email",
                              "caller_email", ["order_id"], how="inner")
    by_email = by_email.select("caller_id", "order_id")
    # Admins are in no other branch, so only the others' pairs can repeat.
    return by_admin.unionByName(by_token.unionByName(by_email).distinct())


def visible_order_items(callers: DataFrame, profiles: DataFrame, orders: DataFrame,
                        order_items: DataFrame) -> DataFrame:
    """Distinct (caller_id, item_id) pairs whose order the caller may read."""
    pairs = visible_orders(callers, profiles, orders)
    items = order_items.select(F.col("id").alias("item_id"), "order_id").distinct()
    return pairs.join(items, "order_id").select("caller_id", "item_id")


def visible_rows(profiles: DataFrame, products: DataFrame, payment_methods: DataFrame,
                 log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows of five tables each signed-in user may read, counted per (caller, table)."""
    tables = {"products": products, "payment_methods": payment_methods, "profiles": profiles,
              "order_status_log": log, "ledger": ledger}
    stacked = None
    for name, df in tables.items():
        part = df.select(F.lit(name).alias("table_name"))
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.groupBy("table_name").agg(F.count(F.lit(1)).alias("_rows"))
    callers = admin_lookup(profiles).withColumnRenamed("id", "caller_id")
    # ``counts`` has one row per table, five in all.
    joined = callers.crossJoin(F.broadcast(counts))
    table, adm = F.col("table_name"), F.col("is_admin")
    visible = (F.when(table.isin("products", "payment_methods") | adm, F.col("_rows"))
               .when(table == "profiles", F.lit(1)).otherwise(F.lit(0)))
    return joined.select("caller_id", "table_name", visible.cast("long").alias("visible_count"))


# Reference SQL (DuckDB) of the reports above.

ADMIN_FLAGS_SQL = """
WITH a AS (SELECT actor_id FROM order_commands UNION SELECT actor_id FROM account_changes
           UNION SELECT actor_id FROM product_changes)
SELECT a.actor_id AS caller_id, p.id IS NOT NULL AS has_profile, coalesce(p.is_admin, false) AS is_admin
FROM a LEFT JOIN profiles p ON p.id = a.actor_id WHERE a.actor_id IS NOT NULL
"""

AUTHORIZE_COMMANDS_SQL = """
WITH r AS (
  SELECT DISTINCT 'order_commands' AS feed, seq, actor_id, false AS self FROM order_commands
  UNION ALL SELECT DISTINCT 'account_changes', seq, actor_id, kind = 'signup' FROM account_changes
  UNION ALL SELECT DISTINCT 'product_changes', seq, actor_id, false FROM product_changes),
f AS (SELECT r.*, r.self OR coalesce(p.is_admin, false) AS allowed
      FROM r LEFT JOIN profiles p ON p.id = r.actor_id)
SELECT feed, seq, actor_id, allowed, CASE WHEN NOT allowed THEN 'forbidden' END AS reason FROM f
"""

VISIBLE_ROWS_SQL = """
WITH n AS (
  SELECT 'products' AS t, count(*) AS c FROM products
  UNION ALL SELECT 'payment_methods', count(*) FROM payment_methods
  UNION ALL SELECT 'profiles', count(*) FROM profiles
  UNION ALL SELECT 'order_status_log', count(*) FROM order_status_log
  UNION ALL SELECT 'ledger', count(*) FROM ledger)
SELECT p.id AS caller_id, n.t AS table_name,
       (CASE WHEN n.t IN ('products', 'payment_methods') OR p.is_admin THEN n.c
             WHEN n.t = 'profiles' THEN 1 ELSE 0 END)::BIGINT AS visible_count
FROM profiles p CROSS JOIN n
"""
