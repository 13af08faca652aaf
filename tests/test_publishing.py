"""Jobs that write: CSV reports, published table sets, quarantine, deletes and reruns."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from shopframe.plans import orders as order_plans
from shopframe.plans.publish import publish_added, published
from shopframe.sources.store import Store


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="publish-test-")


def test_a_published_run_opens_as_a_store(spark, small_dir, out_dir):
    stored = Store(spark, small_dir)
    rows = stored.ledger.limit(3).withColumn("id", F.concat(F.lit("new-"), F.col("id")))
    assert publish_added(spark, stored, "ledger", rows, out_dir).count() == 3
    assert Store(spark, out_dir).ledger.count() == stored.ledger.count() + 3


def test_a_missing_column_fails_the_load(spark, small_dir, out_dir):
    Store(spark, small_dir).order_items.drop("product_id").write.parquet(f"{out_dir}/order_items.parquet")
    with pytest.raises(ValueError, match="product_id"):
        Store(spark, out_dir).order_items


def test_delete_orders_leaves_no_trace(spark, small_dir, out_dir):
    s = Store(spark, small_dir)
    doomed = s.shop_orders.where(F.col("status") == "cancelled").select("id")
    order_plans.delete_orders(spark, s, doomed, out_dir)
    ids = {r.id for r in doomed.collect()}
    for name, key in [("shop_orders", "id"), ("order_items", "order_id"),
                      ("order_status_log", "order_id"), ("ledger", "order_id")]:
        left = {r[0] for r in published(spark, out_dir, name).select(key).collect()}
        assert not (left & ids)
    assert published(spark, out_dir, "shop_orders").count() == s.shop_orders.count() - len(ids)


def test_replay_publishes_a_consistent_set(spark, small_dir, out_dir):
    s = Store(spark, small_dir)
    out = order_plans.replay_order_commands(spark, s, out_dir)
    ledger = published(spark, out, "ledger")
    assert ledger.count() > s.ledger.count()
    assert ledger.select("id").distinct().count() == ledger.count()
    log = published(spark, out, "order_status_log")
    assert log.select("id").distinct().count() == log.count()
    again = order_plans.replay_order_commands(spark, s, f"{out_dir}-again")
    assert_same_rows(published(spark, again, "ledger").collect(), ledger.collect())


def test_landed_images_are_listed_without_their_bytes(spark, out_dir):
    from shopframe.sources.images import check_image_links, landed_images

    # Made-up image files for the test.
    os.makedirs(f"{out_dir}/bucket/a")
    for name in ("front.jpg", "back.png"):
        with open(f"{out_dir}/bucket/a/{name}", "wb") as fh:
            fh.write(b"\x89fake-image-bytes")
    landed = landed_images(spark, f"{out_dir}/bucket")
    assert sorted(r.file_name for r in landed.collect()) == ["back.png", "front.jpg"]
    plan = landed._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("\n")[0]
    manifest = spark.createDataFrame(
        [(1, "p1", ["https://cdn.example.test/a/front.jpg?w=1", "https://cdn.example.test/x/gone.jpg"])],
        "seq long, product_id string, images array<string>")
    got = {r.file_name: r.landed for r in check_image_links(manifest, landed).collect()}
    assert got == {"front.jpg": True, "gone.jpg": False}
