"""Shared pieces of the streaming jobs: feed sources and versioned batch outputs.

Feeds arrive as Parquet files in a landing folder and are read with their
declared schema. Every attempt of a micro-batch writes its rows into a new
folder ``batch_id=N/attempt=A`` of each output table and then records the
attempt under ``_commits``. Readers take, per batch, the latest recorded
attempt, so a batch that is run again after a failure replaces its earlier
rows instead of adding them twice, and nothing is ever deleted. Progress and
operator state live in the query's checkpoint folder, so a restarted query
neither loses nor repeats batches.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_feed(spark: SparkSession, landing_dir: str, schema: T.StructType,
              files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of a landing folder of feed files with the feed's declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one attempt of batch ``batch_id`` of the table at ``path``, then record it."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{path}/batch_id={batch_id}/attempt={attempt}")
    record = df.sparkSession.createDataFrame([(int(batch_id), attempt)], "batch_id long, attempt string")
    record.coalesce(1).write.mode("errorifexists").json(f"{path}/_commits/{batch_id}-{attempt}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the latest recorded attempt of every batch, with their batch_id."""
    commits = spark.read.schema("batch_id long, attempt string").json(f"{path}/_commits/*")
    latest = commits.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    # Folders starting with '_' (the commit records) are not read as data; the
    # semi join keeps only the latest committed attempt of each batch, and its
    # small side (one row per batch) lets Spark prune the other attempts' folders.
    rows = spark.read.parquet(path)
    return rows.join(F.broadcast(latest), ["batch_id", "attempt"], "left_semi").drop("attempt")


def run_to_end(writer, checkpoint_dir: str):
    """Start a query that processes everything available (in several batches) and wait for it."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
