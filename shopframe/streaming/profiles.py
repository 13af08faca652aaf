"""Profile provisioning from the account feed read as a stream.

Only sign-ups matter. A streaming aggregation keeps, per user id, the
sign-up with the lowest seq seen so far (its state survives restarts through
the checkpoint); each batch writes the users whose first sign-up changed.
The current set of new profiles is the latest value per user, minus users
that already had a stored profile. A repeated seq changes nothing, and the
result does not depend on how the feed is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.sources.schemas import ACCOUNT_CHANGES
from shopframe.streaming.common import read_batches, read_feed, run_to_end, write_batch


def first_signups(changes: DataFrame) -> DataFrame:
    """Per user id: the sign-up with the lowest seq."""
    return (changes.where(F.col("kind") == "signup").groupBy("user_id")
            .agg(F.min_by(F.struct("seq", "email", "ts"), F.col("seq")).alias("first")))


def run_profile_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = 1):
    """Process the landed account changes and write the first sign-ups that changed."""
    stream = first_signups(read_feed(spark, landing_dir, ACCOUNT_CHANGES, files_per_batch))
    writer = (stream.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_batch(df, out_dir, batch_id)))
    return run_to_end(writer, checkpoint_dir)


def provisioned_profiles(spark: SparkSession, out_dir: str, profiles: DataFrame) -> DataFrame:
    """New profiles from everything the stream has processed so far."""
    firsts = read_batches(spark, out_dir)
    current = firsts.groupBy("user_id").agg(F.min_by("first", F.col("first.seq")).alias("first"))
    fresh = current.join(profiles.select(F.col("id").alias("user_id")), "user_id", "left_anti")
    return fresh.select(F.col("user_id").alias("id"), F.col("first.email").alias("email"),
                        F.lit(False).alias("is_admin"), F.lit("active").alias("status"),
                        F.lit(None).cast("timestamp").alias("deleted_at"),
                        F.col("first.ts").alias("created_at"))
