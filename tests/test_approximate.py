"""Approximate quantiles and distinct counts stay inside their stated error against exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

import models
from conftest import data_dir
from shopframe.operators import finance
from shopframe.sources.store import Store


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quantile_ranks_within_one_percent(spark, scale):
    folder = data_dir(scale)
    per_month = defaultdict(list)
    for o in models.read(folder, "shop_orders"):
        if o["status"] != "cancelled":
            per_month[o["created_at"].strftime("%Y-%m")].append(o["total"])
    got = finance.revenue_quantiles_by_month(Store(spark, folder).shop_orders).collect()
    assert {r.key for r in got} == set(per_month)
    for r in got:
        totals = sorted(per_month[r.key])
        n = len(totals)
        assert r.order_count == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = math.ceil(q * n)
            # ranks (1-based) that hold this value
            lo = next(i for i, t in enumerate(totals, 1) if t == value)
            hi = max(i for i, t in enumerate(totals, 1) if t == value)
            distance = 0 if lo <= exact_rank <= hi else min(abs(lo - exact_rank), abs(hi - exact_rank))
            assert distance <= max(1, 0.01 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_buyers_within_five_percent_on_most_days(spark, scale):
    folder = data_dir(scale)
    buyers, counts = defaultdict(set), defaultdict(int)
    for o in models.read(folder, "shop_orders"):
        day = o["created_at"].strftime("%Y-%m-%d")
        buyers[day].add(o["email"].strip(models.WS).lower())
        counts[day] += 1
    got = finance.approx_distinct_buyers_by_day(Store(spark, folder).shop_orders).collect()
    assert {r.key for r in got} == set(buyers)
    good = sum(1 for r in got if abs(r.buyers - len(buyers[r.key])) <= 0.05 * len(buyers[r.key]))
    assert all(r.order_count == counts[r.key] for r in got)
    assert good >= 0.95 * len(got)
