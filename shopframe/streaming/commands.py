"""The order command replay kept current as commands stream in.

Commands are de-duplicated by seq in the stream (the set of seen seqs is
operator state, so a command delivered again in a later batch or after a
restart is applied once). Each batch validates its commands against the
stored orders that they name and writes, per batch: the validated commands, new
status-log rows, refund and payout ledger rows, rejected commands, customer
e-mails, and candidate automatic payments (first accepted delivery in the
batch of an order without a stored payment).

The current orders and the automatic payments are derived from everything
written so far with the same per-order aggregates as the batch replay, so
they do not depend on how the feed was cut into batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import commands
from shopframe.sources.schemas import ORDER_COMMANDS
from shopframe.sources.store import Store
from shopframe.streaming.common import read_batches, read_feed, run_to_end, write_batch

OUTPUTS = ("commands", "order_status_log", "ledger", "auto_payment_candidates", "rejects", "outbox")


def _apply_batch(store: Store, out_dir: str, shop_name: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        # Only rows of the batch's orders leave the scans of the large tables.
        named = batch.select(F.col("order_id").alias("_named")).distinct()
        orders = store.shop_orders.join(named, F.col("id") == F.col("_named"), "left_semi")
        ledger = store.ledger.join(named, F.col("order_id") == F.col("_named"), "left_semi")
        validated = commands.validate_commands(batch, orders, store.profiles).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(validated, f"{out_dir}/commands", batch_id)
            write_batch(commands.append_status_log(validated), f"{out_dir}/order_status_log", batch_id)
            money = (commands.record_refunds(validated).withColumn("type", F.lit("refund"))
                     .unionByName(commands.record_payouts(validated).withColumn("type", F.lit("payout"))))
            write_batch(money, f"{out_dir}/ledger", batch_id)
            write_batch(commands.auto_payments(validated, ledger),
                        f"{out_dir}/auto_payment_candidates", batch_id)
            write_batch(commands.rejected(validated), f"{out_dir}/rejects", batch_id)
            write_batch(commands.status_notifications(validated, shop_name), f"{out_dir}/outbox", batch_id)
        finally:
            validated.unpersist()
            batch.unpersist()

    return apply


def run_command_stream(spark: SparkSession, store: Store, landing_dir: str, out_dir: str,
                       checkpoint_dir: str, shop_name: str = "Shop", files_per_batch: int | None = 1):
    """Process the landed admin commands and write each batch's outputs."""
    stream = read_feed(spark, landing_dir, ORDER_COMMANDS, files_per_batch).dropDuplicates(["seq"])
    writer = stream.writeStream.foreachBatch(_apply_batch(store, out_dir, shop_name))
    return run_to_end(writer, checkpoint_dir)


def current_orders(spark: SparkSession, store: Store, out_dir: str) -> DataFrame:
    """id, status, payment_status, updated_at of every order after the commands seen so far."""
    validated = read_batches(spark, f"{out_dir}/commands").drop("batch_id")
    return commands.replay_orders(store.shop_orders, validated)


def automatic_payments(spark: SparkSession, out_dir: str) -> DataFrame:
    """One payment per order: the candidate from its earliest accepted delivery."""
    candidates = read_batches(spark, f"{out_dir}/auto_payment_candidates").drop("batch_id")
    return (candidates.groupBy("order_id")
            .agg(F.min_by(F.struct("id", "seq", "amount", "method", "note", "created_at"), "seq").alias("p"))
            .select("p.id", "order_id", "p.seq", "p.amount", "p.method", "p.note", "p.created_at"))
