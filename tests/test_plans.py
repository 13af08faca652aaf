"""Physical plans: filters reach the scan, batch jobs run no Python, and no large cross products."""

from __future__ import annotations

import pytest

from shopframe import jobs
from shopframe.operators import finance
from shopframe.sources.store import Store

# Jobs whose only cross joins pair a result with a one-row or fixed-size table,
# or admins with orders (the definition of the admin rule).
SMALL_CROSS = {"visible_rows", "account_orders", "place_orders", "resolve_payment_method", "stale_carts"}

BATCH_JOBS = [name for name in dir(jobs) if not name.startswith("_") and callable(getattr(jobs, name))
              and getattr(getattr(jobs, name), "__module__", "") == "shopframe.jobs"
              and name not in {"apply_product_changes", "apply_account_changes_published",
                               "ingest_store_snapshot", "finance_exports", "write_csv",
                               "replay_order_commands", "checkout_orders"}]


def plan_text(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_is_pushed_to_the_scan(spark, small_dir):
    s = Store(spark, small_dir)
    df = finance.pending_payouts(s.shop_orders, s.ledger, "2025-06-01", "2025-12-31", "Europe/Berlin")
    text = plan_text(df)
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(created_at" in p and "LessThanOrEqual(created_at" in p
               and "EqualTo(payment_method,Cash on delivery)" in p for p in pushed)
    assert any("EqualTo(type,payout)" in p for p in pushed)


def test_scans_read_only_needed_columns(spark, small_dir):
    df = jobs.gross_revenue(spark, small_dir)
    text = plan_text(df)
    assert "ReadSchema: struct<status:string,total:decimal(18,2)>" in text


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_jobs_stay_in_the_jvm(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    if name not in SMALL_CROSS:
        assert "CartesianProduct" not in text
        assert "BroadcastNestedLoopJoin" not in text


def test_top_orders_per_email_are_cut_before_the_shuffle(spark, small_dir):
    text = plan_text(jobs.recent_orders_per_user(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text
