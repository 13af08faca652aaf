"""Product image files landed in a storage folder, read as metadata only.

The catalog stores image URLs; the files themselves live outside the tables.
``landed_images`` lists them with Spark's ``binaryFile`` source without
reading their bytes (only path, size and time are selected), and
``check_image_links`` tells for each image URL of a catalog save whether a
landed file has that file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.text import url_file_name


def landed_images(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """path, file_name, size and modified time of every file under ``folder``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select("path", url_file_name(F.col("path")).alias("file_name"),
                        F.col("length").alias("size"), F.col("modificationTime").alias("modified_at"))


def check_image_links(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per image of each save in the manifest: its URL and whether a file of that name landed."""
    images = manifest.where(F.col("images").isNotNull()).select(
        "seq", "product_id", F.posexplode("images").alias("position", "url"))
    names = landed.select("file_name").distinct().withColumn("_landed", F.lit(True))
    keyed = images.withColumn("file_name", url_file_name(F.col("url")))
    return (keyed.join(names, "file_name", "left")
            .select("seq", "product_id", "position", "url", "file_name",
                    F.coalesce(F.col("_landed"), F.lit(False)).alias("landed")))
