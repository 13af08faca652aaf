"""A store layout for date-range reports: time-ordered tables partitioned by month.

``write_monthly_store`` copies a store folder, writing ``shop_orders``,
``ledger`` and ``order_status_log`` partitioned by ``created_month`` (the UTC
``yyyy-MM`` of ``created_at``) and the other tables as they are. Reports read
such a folder like any other; their date-range filter adds the matching
month bounds, so Spark skips the months outside the range without opening
their files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shopframe.functions.dates import MONTH_COLUMN
from shopframe.sources.schemas import CORE_TABLES
from shopframe.sources.store import read_table

MONTHLY_TABLES = ("shop_orders", "ledger", "order_status_log")


def write_monthly_store(spark: SparkSession, store_dir: str, out_dir: str,
                        tables=None) -> str:
    """Write the tables of ``store_dir`` into ``out_dir`` (a new folder), month-partitioned where useful."""
    for name in tables or CORE_TABLES:
        df = read_table(spark, store_dir, name)
        writer = None
        if name in MONTHLY_TABLES:
            month = F.date_format(F.convert_timezone(None, F.lit("UTC"),
                                                     F.col("created_at").cast("timestamp_ntz")),
                                  "yyyy-MM")
            # Rows of one month are written together, a few files per month.
            df = df.withColumn(MONTH_COLUMN, month).repartition(MONTH_COLUMN)
            writer = df.write.mode("errorifexists").partitionBy(MONTH_COLUMN)
        else:
            writer = df.write.mode("errorifexists")
        writer.parquet(f"{out_dir}/{name}.parquet")
    return out_dir
