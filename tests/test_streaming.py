"""Streams equal their batch jobs, across several micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from shopframe.operators import carts, commands
from shopframe.sources.store import Store, read_table
from shopframe.sources.schemas import CART_EVENTS
from shopframe.streaming import carts as cart_stream
from shopframe.streaming import commands as command_stream


def land(spark, store_dir, table, landing, parts, files=4, prefix="part"):
    """Write the feed as seq-range files, one after the other; ``parts`` picks which ones."""
    feed = read_table(spark, store_dir, table)
    b = feed.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    step = (b.hi - b.lo) // files + 1
    for i in parts:
        (feed.where((F.col("seq") >= b.lo + i * step) & (F.col("seq") < b.lo + (i + 1) * step))
         .coalesce(1).write.parquet(f"{landing}/{prefix}-{i:04d}"))


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_command_stream_equals_batch_after_restart(spark, small_dir, run_dir):
    s = Store(spark, small_dir)
    land(spark, small_dir, "order_commands", f"{run_dir}/in", [0, 1])
    command_stream.run_command_stream(spark, s, f"{run_dir}/in/*", f"{run_dir}/out", f"{run_dir}/ck")
    # A batch delivered again after the restart must not be applied twice.
    land(spark, small_dir, "order_commands", f"{run_dir}/in", [1], prefix="again")
    land(spark, small_dir, "order_commands", f"{run_dir}/in", [2, 3])
    command_stream.run_command_stream(spark, s, f"{run_dir}/in/*", f"{run_dir}/out", f"{run_dir}/ck")
    validated = commands.validate_commands(s.order_commands, s.shop_orders, s.profiles)
    got = command_stream.current_orders(spark, s, f"{run_dir}/out").collect()
    assert_same_rows(got, commands.replay_orders(s.shop_orders, validated).collect())
    pays = command_stream.automatic_payments(spark, f"{run_dir}/out").collect()
    assert_same_rows(pays, commands.auto_payments(validated, s.ledger).collect())
    from shopframe.streaming.common import read_batches

    log = read_batches(spark, f"{run_dir}/out/order_status_log").drop("batch_id").collect()
    assert_same_rows(log, commands.append_status_log(validated).collect())


def test_cart_stream_equals_batch(spark, small_dir, run_dir):
    s = Store(spark, small_dir)
    land(spark, small_dir, "cart_events", f"{run_dir}/in", [0, 1])
    cart_stream.run_cart_stream(spark, f"{run_dir}/in/*", f"{run_dir}/out", f"{run_dir}/ck")
    land(spark, small_dir, "cart_events", f"{run_dir}/in", [2, 3])
    cart_stream.run_cart_stream(spark, f"{run_dir}/in/*", f"{run_dir}/out", f"{run_dir}/ck")
    got = cart_stream.current_carts(spark, f"{run_dir}/out")
    want = carts.carts_with_lines(s.cart_events)
    assert_same_rows(got.collect(), want.collect())


def test_a_cart_event_behind_applied_ones_is_reported(spark, small_dir, run_dir):
    """The events are made up for the test: seq 5 arrives after seq 9 was applied, and seq 9 once more."""
    rows = {9: ("p1", "First"), 5: ("p2", "Late"), 12: ("p3", "Last")}
    for i, seqs in enumerate([[9], [5, 9], [12]]):
        part = spark.createDataFrame([(s, dt.datetime(2026, 1, 1), 7, "add", rows[s][0], rows[s][1], Decimal("1.00"), "", None) for s in seqs], CART_EVENTS)
        part.coalesce(1).write.parquet(f"{run_dir}/in/part-{i}")
        cart_stream.run_cart_stream(spark, f"{run_dir}/in/*", f"{run_dir}/out", f"{run_dir}/ck")
    assert [tuple(r) for r in cart_stream.late_events(spark, f"{run_dir}/out").collect()] == [(7, 5)]
    assert [line.name for line in cart_stream.current_carts(spark, f"{run_dir}/out").first().lines] == ["First", "Last"]


def test_carts_share_state_rows_and_expire_one_by_one(spark, run_dir):
    """The carts are made up for the test: 320 of them with one event each take eight rows of state."""
    events = spark.range(320).select(
        F.col("id").alias("seq"), F.lit(dt.datetime(2026, 1, 1)).alias("ts"), F.col("id").alias("cart_id"), F.lit("add").alias("kind"), F.lit("p1").alias("product_id"),
        F.lit("Cup").alias("name"), F.lit("2.50").cast("decimal(18,2)").alias("price"), F.lit("").alias("image"), F.lit(None).cast("int").alias("quantity"))
    events.coalesce(1).write.parquet(f"{run_dir}/in/part-0")
    query = cart_stream.run_cart_stream(spark, f"{run_dir}/in/*", f"{run_dir}/out", f"{run_dir}/ck", blocks=8)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 8
    assert {(r.units, r.subtotal) for r in cart_stream.current_carts(spark, f"{run_dir}/out").collect()} == {(1, Decimal("2.50"))}

    fold, kept = cart_stream.cart_fold(idle_timeout_ms=100), {}

    class State:
        exists = property(lambda self: bool(kept.get("value")))
        get = property(lambda self: kept["value"])

        def __init__(self, now, timed_out=False):
            self.now, self.hasTimedOut = now, timed_out

        def getCurrentProcessingTimeMs(self):
            return self.now

        def update(self, value):
            kept["value"] = value

        def setTimeoutDuration(self, ms):
            kept["wait"] = ms

        def remove(self):
            kept.clear()

    add = lambda cart, seq: pd.DataFrame({"event": [json.dumps({"cart_id": cart, "seq": seq, "kind": "add", "product_id": "p1", "price": "1.00"})]})
    list(fold((0,), iter([add(1, 1)]), State(0)))
    list(fold((0,), iter([add(2, 2)]), State(60)))
    assert kept["wait"] == 40 and set(json.loads(kept["value"][0])) == {"1", "2"}
    assert list(fold((0,), iter([]), State(100, True))) == []
    assert kept["wait"] == 60 and set(json.loads(kept["value"][0])) == {"2"}
    list(fold((0,), iter([]), State(160, True)))
    assert not kept
