"""A month-partitioned copy of the store gives the same answers and skips months outside a range."""

from __future__ import annotations

import tempfile

import pytest

from compare import assert_same_rows
from shopframe import jobs
from shopframe.operators import finance, orders
from shopframe.plans.layout import write_monthly_store
from shopframe.sources.store import Store


@pytest.fixture(scope="module")
def monthly_dir(spark, small_dir):
    out = tempfile.mkdtemp(prefix="monthly-store-") + "/store"
    return write_monthly_store(spark, small_dir, out)


RANGE = ("2025-06-01", "2025-08-31", "America/New_York")


def test_range_reports_match_and_prune(spark, small_dir, monthly_dir):
    flat, monthly = Store(spark, small_dir), Store(spark, monthly_dir)
    for build in (
        lambda s: finance.finance_summary(s.shop_orders, s.ledger, *RANGE),
        lambda s: finance.revenue_by_period(s.shop_orders, "week", *RANGE),
        lambda s: finance.pending_payouts(s.shop_orders, s.ledger, *RANGE),
        lambda s: finance.search_transactions(s.ledger, *RANGE),
        lambda s: orders.search_orders(s.shop_orders, s.order_items, from_date=RANGE[0],
                                       to_date=RANGE[1], tz=RANGE[2]).drop("position"),
    ):
        assert_same_rows(build(monthly).collect(), build(flat).collect())
    plan = finance.finance_summary(monthly.shop_orders, monthly.ledger, *RANGE)._jdf \
        .queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(created_month" in plan


@pytest.mark.parametrize("name", ["finance_summary", "replay_order_commands", "checkout_orders",
                                  "status_timeline", "order_detail_view", "check_constraints",
                                  "transaction_ledger", "search_transactions"])
def test_whole_table_jobs_match(spark, small_dir, monthly_dir, name):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, monthly_dir).collect(), job(spark, small_dir).collect())
