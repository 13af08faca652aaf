"""Typed scans of the store tables.

A store folder holds one Parquet table per name (``{root}/{name}.parquet``).
Every read uses the declared schema, so a file whose types do not match or that
lacks a column fails the job instead of silently changing types or giving nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.sources.schemas import ALL_TABLES, CORE_TABLES


def table_path(root: str, name: str) -> str:
    """Path of one table of a store folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one store table or feed with its declared schema; optionally named columns, in order."""
    if name not in ALL_TABLES:
        raise ValueError(f"unknown store table: {name}")
    path = table_path(root, name)
    missing = set(ALL_TABLES[name].names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    df = spark.read.schema(ALL_TABLES[name]).parquet(path)
    if columns:
        df = df.select(*columns)
    return df


class Store:
    """The tables of one store folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str, replaced: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.replaced = replaced or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in ALL_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        if name in self.replaced:
            df = conform(self.replaced[name], name)
            return df.select(*columns) if columns else df
        return read_table(self.spark, self.root, name, columns)

    def replacing(self, tables: dict[str, DataFrame]) -> Store:
        """The same store with other rows for some of its tables."""
        return Store(self.spark, self.root, {**self.replaced, **tables})


def conform(df: DataFrame, name: str) -> DataFrame:
    """``df`` with exactly the declared columns and types of store table ``name``.

    Money computed as a sum is decimal(38,2); a published table must keep the
    declared decimal(18,2), so values are cast back (an amount that no longer
    fits fails the job instead of changing the column type).
    """
    schema = ALL_TABLES[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_store(spark: SparkSession, root: str, table: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Typed scan of one table: every row, repeats included, declared types."""
    return read_table(spark, root, table, columns)


def table_profile(spark: SparkSession, root: str, tables: Sequence[str] | None = None) -> DataFrame:
    """One row per table: table_name, row_count, column_count of a full typed scan.

    The counts of all tables are computed in one job: each scan is reduced to a
    one-row partial count before the union.
    """
    names = list(tables or CORE_TABLES)
    parts = [
        read_table(spark, root, name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count",
                F.lit(len(ALL_TABLES[name].fields)).cast("int").alias("column_count"))
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference SQL (DuckDB) of ``table_profile`` over every table.
LOAD_STORE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, {len(schema.fields)} AS column_count "
    f"FROM {name}" for name, schema in CORE_TABLES.items())


def once_per_delivery(feed: DataFrame) -> DataFrame:
    """A feed with repeated deliveries collapsed.

    A repeated delivery is an identical copy of the row (same seq, same
    values), so dropping whole-row duplicates keeps one row per seq. It runs
    as a hash aggregation on the row, partially inside each partition before
    the shuffle, instead of the sort-based aggregation a ``first()`` per column
    would need.
    """
    return feed.distinct()
