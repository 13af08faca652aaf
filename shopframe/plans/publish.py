"""Publishing several tables as one set.

A job that changes several tables writes each of them into a new run folder
and only then writes a ``_PUBLISHED`` manifest naming them. Readers use a run
folder only when its manifest exists, so a job that fails half-way publishes
nothing, and input tables are never overwritten. Row ids and times of
generated rows come from the input rows, so a rerun writes identical rows
into its own new folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shopframe.sources.schemas import ALL_TABLES
from shopframe.sources.store import Store, conform, table_path

MANIFEST = "_PUBLISHED"


def write_tables(tables: dict[str, DataFrame], out_dir: str, **options: str) -> None:
    """Write every table where a ``Store`` of ``out_dir`` reads it; store tables with their declared columns and types.

    ``options`` are those of Spark's Parquet writer.
    """
    for name, df in tables.items():
        if name in ALL_TABLES:
            df = conform(df, name)
        df.write.mode("errorifexists").options(**options).parquet(table_path(out_dir, name))


def seal(spark: SparkSession, names: Iterable[str], out_dir: str) -> None:
    """Write the manifest that makes the tables of a run folder count as published."""
    manifest = spark.createDataFrame([(name,) for name in names], "table string")
    manifest.coalesce(1).write.mode("errorifexists").text(f"{out_dir}/{MANIFEST}")


def publish(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, **options: str) -> str:
    """Write all tables, then the manifest. ``options`` are those of Spark's Parquet writer."""
    write_tables(tables, out_dir, **options)
    seal(spark, tables, out_dir)
    return out_dir


def published(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read one table of a published run folder (fails when the run is not complete)."""
    names = {r.value for r in spark.read.text(f"{out_dir}/{MANIFEST}").collect()}
    if name not in names:
        raise ValueError(f"{name} is not published in {out_dir}")
    return spark.read.parquet(table_path(out_dir, name))


def publish_added(spark: SparkSession, store: Store, name: str, rows: DataFrame, out_dir: str,
                  **others: DataFrame) -> DataFrame:
    """Publish a store table with ``rows`` added, together with ``others``; return the added rows as written."""
    rows.write.mode("errorifexists").parquet(table_path(out_dir, f"added_{name}"))
    added = spark.read.parquet(table_path(out_dir, f"added_{name}"))
    publish(spark, {name: store.table(name).unionByName(conform(added, name)), **others}, out_dir)
    return added
