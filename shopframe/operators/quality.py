"""Declared constraints of the store tables, checked over whole tables.

Rules: every column declared non-null is non-null; value checks on prices,
totals, amounts, quantities and stock; value domains of payment status,
profile status and ledger type (exact; unknown order statuses are allowed);
foreign keys from items, ledger and status log to their parents (a null
optional reference is not checked); and a unique first column per table.

Each table gets one ``broken`` array per row, so the same evaluation serves
the violation report and the quarantine of a snapshot load. Foreign keys and
repeated keys are first reduced to a list of faulty values (``faulty_keys``),
which is written once. In a healthy store the list is short, and Spark sends so
small a file to the rows instead of shuffling them. A best seller is one value in
it, however many rows name it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.session import new_run_dir
from shopframe.sources.schemas import (
    LEDGER_TYPES, PAYMENT_STATUSES, PROFILE_STATUSES, STORE_TABLES)

# (table, column, parent table)
FOREIGN_KEYS = {
    "order_items": [("order_id", "shop_orders"), ("product_id", "products")],
    "ledger": [("order_id", "shop_orders")],
    "order_status_log": [("order_id", "shop_orders"), ("changed_by", "profiles")],
}


def _value_checks(table: str) -> list[tuple[str, Column]]:
    """(column, predicate that must hold when the value is not null) of a table."""
    c = F.col
    rules = {
        "products": [("price", c("price") >= 0), ("stock", c("stock") >= 0)],
        "shop_orders": [("total", c("total") >= 0),
                        ("payment_status", c("payment_status").isin(*PAYMENT_STATUSES))],
        "order_items": [("price", c("price") >= 0), ("quantity", c("quantity") > 0)],
        "profiles": [("status", c("status").isin(*PROFILE_STATUSES))],
        "ledger": [("type", c("type").isin(*LEDGER_TYPES)), ("amount", c("amount") >= 0)],
    }
    return rules.get(table, [])


def faulty_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, rule and value of every reference without a parent and of every key held by several rows.

    The list is written to the shared folder, so that all checks read it instead of working it out again.
    """
    found = []
    for table, schema in STORE_TABLES.items():
        key = schema.fields[0].name
        copies = tables[table].where(F.col(key).isNotNull()).groupBy(F.col(key).alias("value")).agg(F.count(F.lit(1)).alias("copies"))
        found.append((table, "primary_key", copies.where("copies > 1").select("value")))
        for column, parent in FOREIGN_KEYS.get(table, []):
            named = tables[table].where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
            keys = tables[parent].select(F.col(STORE_TABLES[parent].fields[0].name).alias("value"))
            found.append((table, f"foreign_key:{column}", named.join(keys, "value", "left_anti")))
    spark = tables["products"].sparkSession
    path = f"{new_run_dir(spark, 'faults')}/keys"
    rows = (values.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "value") for table, rule, values in found)
    reduce(DataFrame.unionByName, rows).write.parquet(path)
    return spark.read.parquet(path)


def with_broken_rules(df: DataFrame, table: str, faults: DataFrame, with_repeats: bool = True) -> DataFrame:
    """The rows ``df`` of a table with ``broken``: the rules each row breaks (empty when clean).

    ``faults`` are the store's ``faulty_keys``. ``with_repeats`` adds 'primary_key' to every row
    whose key is repeated, as the quarantine of a load needs.
    """
    schema = STORE_TABLES[table]
    key = schema.fields[0].name
    rules: list[Column] = []
    for field in schema.fields:
        if not field.nullable:
            rules.append(F.when(F.col(field.name).isNull(), F.lit(f"not_null:{field.name}")))
    for column, predicate in _value_checks(table):
        rules.append(F.when(F.col(column).isNotNull() & ~predicate, F.lit(f"check:{column}")))
    looked_up = [(column, f"foreign_key:{column}") for column, _ in FOREIGN_KEYS.get(table, [])]
    looked_up += [(key, "primary_key")] if with_repeats else []
    for i, (column, rule) in enumerate(looked_up):
        values = faults.where((F.col("table_name") == table) & (F.col("rule") == rule)).select(
            F.col("value").alias("_value"), F.lit(True).alias(f"_fault{i}"))
        df = df.join(values, F.col(column) == F.col("_value"), "left").drop("_value")
        rules.append(F.when(F.col(f"_fault{i}"), F.lit(rule)))
    helper = [f"_fault{i}" for i in range(len(looked_up))]
    return df.withColumn("broken", F.array_compact(F.array(*rules))).drop(*helper)


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, row_key, rule) broken; row_key is the row's first column."""
    faults = faulty_keys(tables)
    found = [faults.where("rule = 'primary_key'").select("table_name", F.col("value").alias("row_key"), "rule")]
    for table, schema in STORE_TABLES.items():
        found.append(with_broken_rules(tables[table], table, faults, with_repeats=False).select(
            F.lit(table).alias("table_name"), F.col(schema.fields[0].name).cast("string").alias("row_key"), F.explode("broken").alias("rule")))
    return reduce(DataFrame.unionByName, found).distinct()


# Reference SQL (DuckDB) of the violation report and of the snapshot quarantine counts.

_SQL_CHECKS = {
    "products": [("price", "price >= 0"), ("stock", "stock >= 0")],
    "shop_orders": [("total", "total >= 0"),
                    ("payment_status", "payment_status IN ('unpaid', 'paid', 'refunded')")],
    "order_items": [("price", "price >= 0"), ("quantity", "quantity > 0")],
    "profiles": [("status", "status IN ('active', 'suspended')")],
    "ledger": [("type", "type IN ('payment', 'refund', 'payout')"), ("amount", "amount >= 0")],
}


def _violations_sql(table: str) -> list[str]:
    schema = STORE_TABLES[table]
    key = schema.fields[0].name
    head = f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS row_key"
    parts = [f"{head}, 'not_null:{f.name}' AS rule FROM {table} WHERE {f.name} IS NULL"
             for f in schema.fields if not f.nullable]
    parts += [f"{head}, 'check:{col}' FROM {table} WHERE {col} IS NOT NULL AND NOT ({cond})"
              for col, cond in _SQL_CHECKS.get(table, [])]
    for col, parent in FOREIGN_KEYS.get(table, []):
        pkey = STORE_TABLES[parent].fields[0].name
        parts.append(f"{head}, 'foreign_key:{col}' FROM {table} WHERE {col} IS NOT NULL "
                     f"AND {col} NOT IN (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)")
    parts.append(f"{head}, 'primary_key' FROM {table} WHERE {key} IN "
                 f"(SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)")
    return parts


CHECK_CONSTRAINTS_SQL = "\nUNION\n".join(p for t in STORE_TABLES for p in _violations_sql(t))


def _bad_rows_sql(table: str) -> str:
    schema = STORE_TABLES[table]
    key = schema.fields[0].name
    conds = [f"{f.name} IS NULL" for f in schema.fields if not f.nullable]
    conds += [f"({col} IS NOT NULL AND NOT ({cond}))" for col, cond in _SQL_CHECKS.get(table, [])]
    for col, parent in FOREIGN_KEYS.get(table, []):
        pkey = STORE_TABLES[parent].fields[0].name
        conds.append(f"({col} IS NOT NULL AND {col} NOT IN (SELECT {pkey} FROM {parent} "
                     f"WHERE {pkey} IS NOT NULL))")
    conds.append(f"{key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)")
    bad = " OR ".join(conds)
    return (f"SELECT '{table}' AS table_name, count(*) AS rows_read, "
            f"count(*) FILTER (WHERE NOT coalesce({bad}, false)) AS rows_kept, "
            f"count(*) FILTER (WHERE coalesce({bad}, false)) AS rows_quarantined FROM {table}")


INGEST_STORE_SNAPSHOT_SQL = "\nUNION ALL\n".join(_bad_rows_sql(t) for t in STORE_TABLES)
