"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """The smallest node reachable from every node of ``links`` (columns a and b).

    Returns node and component. Each round takes the smallest label among a node's
    neighbours, then the label of that label, and writes the labels below ``folder``;
    it ends when no label changes. Only counts reach the driver.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both.distinct().write.parquet(f"{folder}/links")
    edges = spark.read.parquet(f"{folder}/links")
    labels = edges.groupBy("a").agg(F.min("b").alias("lowest")).select(
        F.col("a").alias("node"), F.least("a", "lowest").alias("component"), F.lit(True).alias("changed"))
    step = 0
    while True:
        labels.write.parquet(f"{folder}/labels-{step}")
        labels = spark.read.parquet(f"{folder}/labels-{step}")
        if labels.where("changed").isEmpty():
            return labels.select("node", "component")
        near = (edges.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        hooked = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        up = labels.select(F.col("node").alias("next"), F.col("component").alias("above"))
        labels = hooked.join(up, "next").select("node", F.col("above").alias("component"),
                                                (F.col("above") != F.col("component")).alias("changed"))
        step += 1
