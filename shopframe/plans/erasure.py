"""Erasing the personal data of deleted customers while every figure stays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators.customers import customer_key
from shopframe.operators.skew import lookup_join
from shopframe.plans.publish import seal, write_tables
from shopframe.sources.store import Store, table_path

PERSONAL = ("customer_name", "email", "phone", "address")
ERASED = "erased"


def erased_emails(profiles: DataFrame) -> DataFrame:
    """E-mails (trimmed, lower case, column ``_erase``) that only deleted profiles have; blank ones are nobody's."""
    keyed = profiles.select(customer_key().alias("_erase"), F.col("deleted_at").isNotNull().alias("deleted")).where("_erase != ''")
    return keyed.groupBy("_erase").agg(F.min("deleted").alias("deleted")).where("deleted").select("_erase")


def _changed(table: DataFrame, columns: tuple[str, ...], new: dict[str, Column]) -> DataFrame:
    """``table`` with new values in ``columns``, and whether any of them changed in ``_changed``."""
    differs = reduce(lambda a, b: a | b, (~F.col(c).eqNullSafe(new[c]) for c in columns))
    return table.withColumns({"_changed": differs, **{f"_new_{c}": new[c] for c in columns}}).drop(*columns).withColumnsRenamed(
        {f"_new_{c}": c for c in columns})


def erased_tables(store: Store) -> dict[str, DataFrame]:
    """profiles, account_changes, shop_orders and checkouts without personal data of deleted customers, each with ``_changed``."""
    profiles = store.profiles
    gone = profiles.where("deleted_at IS NOT NULL").select(F.col("id").alias("_gone"), F.lit(True).alias("_is_gone"))
    emails = erased_emails(profiles).withColumn("_is_erased", F.lit(True))
    no_email = F.lit(None).cast("string")
    changes = lookup_join(store.account_changes, gone, "user_id", "_gone", ["seq"])
    tables = {
        "profiles": _changed(profiles, ("email",), {"email": F.when(F.col("deleted_at").isNull(), F.col("email"))}),
        "account_changes": _changed(changes, ("email",), {"email": F.when(F.col("_is_gone"), no_email).otherwise(F.col("email"))}),
    }
    for name, key in (("shop_orders", "id"), ("checkouts", "checkout_id")):
        rows = lookup_join(store.table(name).withColumn("_key", customer_key()), emails, "_key", "_erase", [key])
        tables[name] = _changed(rows, PERSONAL, {c: F.when(F.col("_is_erased"), F.lit(ERASED)).otherwise(F.col(c)) for c in PERSONAL})
    return {name: table.select(*store.table(name).columns, "_changed") for name, table in tables.items()}


def personal_data_left(before: Store, after: Store) -> DataFrame:
    """table_name and number of the rows of ``after`` that still hold what should have been erased, by the profiles of ``before``."""
    gone = before.profiles.where("deleted_at IS NOT NULL").select(F.col("id").alias("user_id"))
    emails = erased_emails(before.profiles)
    left = {
        "profiles": after.profiles.where("deleted_at IS NOT NULL AND email IS NOT NULL"),
        "account_changes": after.account_changes.where("email IS NOT NULL").join(gone, "user_id", "left_semi"),
        **{name: after.table(name).withColumn("_erase", customer_key()).join(emails, "_erase", "left_semi") for name in ("shop_orders", "checkouts")},
    }
    counts = [rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, rows in left.items()]
    return reduce(DataFrame.unionByName, counts).where("rows > 0")


def erase_customers(spark: SparkSession, store: Store, out_dir: str) -> DataFrame:
    """Write the four tables without the deleted customers' data, check them and publish them as one set.

    Returns table_name and row_key (the table's first column) of every row that changed. Nothing is published if the check still finds
    personal data that should be gone.
    """
    tables = erased_tables(store)
    # Which rows changed is kept beside the tables, not in them.
    changed = [rows.where("_changed").select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).cast("string").alias("row_key")).distinct()
               for name, rows in tables.items()]
    write_tables({name: rows.drop("_changed") for name, rows in tables.items()}
                 | {"erased_rows": reduce(DataFrame.unionByName, changed)}, out_dir)
    left = personal_data_left(store, Store(spark, out_dir)).collect()
    if left:
        raise RuntimeError(f"personal data left after erasure: {', '.join(f'{r.table_name} {r.rows}' for r in left)}")
    seal(spark, [*tables, "erased_rows"], out_dir)
    return spark.read.parquet(table_path(out_dir, "erased_rows"))
