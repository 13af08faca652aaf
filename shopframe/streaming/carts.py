"""Carts kept current per cart as cart events stream in.

State is kept per cart with ``applyInPandasWithState``: the cart's lines and
the last seq applied, so it does not grow with the events. Most carts have a
few events in a batch, and Spark's work for each call of the state function
takes far longer than those, so carts are dealt over a fixed number of blocks,
and the carts of a block share a call and a state row. Events come in and carts
go out as one column of JSON for the same reason. Each batch hands a cart's new events, sorted by seq, to a
small fold. Events up to the last seq
are skipped: they are repeated deliveries (also across batches and restarts),
or they came after later ones were applied and can no longer take their place.
The batches' outputs name the seqs applied and skipped; ``late_events`` tells
the two kinds apart. Carts never expire unless an idle timeout is given. Each
batch writes the carts it got events for; the current carts are the latest
version of each.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopframe.sources.schemas import CART_EVENTS
from shopframe.streaming.common import read_batches, read_feed, run_to_end, write_batch

BLOCKS = 16_384
STATE_SCHEMA = "carts string"
CART_SCHEMA = "cart_id long, line_count int, units long, subtotal string, lines string, applied array<long>, skipped array<long>"
LINES_SCHEMA = ("array<struct<product_id:string,name:string,price:decimal(18,2),"
                "image:string,quantity:int>>")


def apply_events(lines: list[dict], last_seq: int | None, events: list[dict]) -> tuple[list[dict], list[int], list[int]]:
    """A cart's lines after its events (any order, repeats allowed), and the seqs applied and skipped. Null fields may be missing."""
    applied, skipped = [], []
    for seq, event in sorted({event["seq"]: event for event in events}.items()):
        if last_seq is not None and seq <= last_seq:
            skipped.append(seq)
            continue
        applied.append(seq)
        product_id, kind = event.get("product_id"), event["kind"]
        if kind == "clear":
            lines = []
            continue
        if product_id is None:
            continue
        found = next((line for line in lines if line["product_id"] == product_id), None)
        if kind == "add":
            if found is not None:
                found["quantity"] += 1
            else:
                lines.append({"product_id": product_id, "name": event.get("name"), "price": event.get("price"),
                              "image": event.get("image"), "quantity": 1})
        elif kind == "set_quantity":
            q = event.get("quantity")
            if q is None or q <= 0:
                lines = [line for line in lines if line["product_id"] != product_id]
            elif found is not None:
                found["quantity"] = q
    return lines, applied, skipped


def cart_after(cart_id: int, saved: dict | None, events: list[dict], now: int) -> tuple[dict, dict]:
    """What is kept of a cart after its events, and the version to write."""
    saved = saved or {"lines": [], "last_seq": None}
    lines, applied, skipped = apply_events(saved["lines"], saved["last_seq"], events)
    units = sum(line["quantity"] for line in lines)
    subtotal = sum((Decimal(line["price"]) * line["quantity"] for line in lines if line["price"] is not None), Decimal("0"))
    kept = {"lines": lines, "last_seq": applied[-1] if applied else saved["last_seq"], "active": now}
    return kept, {"cart_id": cart_id, "line_count": len(lines), "units": units, "subtotal": str(subtotal),
                  "lines": json.dumps(lines), "applied": applied, "skipped": skipped}


def cart_fold(idle_timeout_ms: int | None = None):
    """The state function for a block of carts; a cart idle longer than the timeout is dropped."""

    def fold(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        carts = json.loads(state.get[0]) if state.exists else {}
        events = defaultdict(list)
        if not state.hasTimedOut:
            for batch in batches:
                for text in batch["event"].array:
                    event = json.loads(text)
                    events[event["cart_id"]].append(event)
        versions = []
        for cart_id, its_events in events.items():
            carts[str(cart_id)], version = cart_after(cart_id, carts.get(str(cart_id)), its_events, now)
            versions.append(json.dumps(version))
        if idle_timeout_ms:
            carts = {cart_id: cart for cart_id, cart in carts.items() if now - cart["active"] < idle_timeout_ms}
        if not carts:
            state.remove()
            return
        state.update((json.dumps(carts),))
        if idle_timeout_ms:
            state.setTimeoutDuration(min(cart["active"] for cart in carts.values()) + idle_timeout_ms - now)
        if versions:
            yield pd.DataFrame({"cart": versions})

    return fold


def run_cart_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    files_per_batch: int | None = 1, idle_timeout_ms: int | None = None, blocks: int = BLOCKS):
    """Process the landed cart events and write the carts each batch changed.

    A batch rewrites the state of every block it has events for, so a store with very many carts and small
    batches needs more ``blocks``. Their number must stay the same for the life of a checkpoint.
    """
    from shopframe.session import ship_package

    ship_package(spark)
    events = read_feed(spark, landing_dir, CART_EVENTS, files_per_batch)
    timeout = (GroupStateTimeout.ProcessingTimeTimeout if idle_timeout_ms
               else GroupStateTimeout.NoTimeout)
    event = F.struct("cart_id", "seq", "kind", "product_id", "name", F.col("price").cast("string").alias("price"), "image", "quantity")
    carts = (events.select(F.pmod(F.xxhash64("cart_id"), F.lit(blocks)).alias("block"), F.to_json(event).alias("event"))
             .groupBy("block")
             .applyInPandasWithState(cart_fold(idle_timeout_ms), "cart string", STATE_SCHEMA, "update", timeout)
             .select(F.from_json("cart", CART_SCHEMA).alias("cart")).select("cart.*"))
    writer = (carts.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_batch(df, out_dir, batch_id)))
    return run_to_end(writer, checkpoint_dir)


def late_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """cart_id and seq of the events that came too late to be applied."""
    batches = read_batches(spark, out_dir)
    skipped, applied = (batches.select("cart_id", F.explode(name).alias("seq")) for name in ("skipped", "applied"))
    return skipped.distinct().join(applied, ["cart_id", "seq"], "left_anti")


def current_carts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest version of every cart: totals and lines sorted by position."""
    versions = read_batches(spark, out_dir)
    latest = versions.groupBy("cart_id").agg(
        F.max_by(F.struct("line_count", "units", "subtotal", "lines"), "batch_id").alias("c"))
    return latest.select(
        "cart_id", F.col("c.line_count").alias("line_count"), F.col("c.units").alias("units"),
        F.col("c.subtotal").cast("decimal(38,2)").alias("subtotal"),
        F.from_json(F.col("c.lines"), LINES_SCHEMA).alias("lines"))
