"""Search filters with parameters, against DuckDB SQL with the same parameters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from shopframe.operators import catalog, finance, orders
from shopframe.sources.store import Store


@pytest.fixture(scope="module")
def s(spark, small_dir):
    return Store(spark, small_dir)


def _ids(rows):
    return [r.id for r in sorted(rows, key=lambda r: r.position)]


def test_product_search_filters_and_page(s, duck):
    got = catalog.search_products(s.products, featured=True, search="  an ", start=1, end=3).collect()
    want = duck.sql("""
        SELECT id FROM products WHERE featured AND name ILIKE '%an%'
        ORDER BY created_at DESC, id LIMIT 3 OFFSET 1""").fetchall()
    assert _ids(got) == [r[0] for r in want]
    assert [r.position for r in sorted(got, key=lambda r: r.position)] == list(range(1, 1 + len(want)))


def test_product_search_wildcards_and_falsy_arguments(s, duck):
    all_rows = catalog.search_products(s.products, featured=False, category="", search="").count()
    assert all_rows == s.products.count()
    got = catalog.search_products(s.products, search="o_t").collect()
    want = duck.sql("SELECT id FROM products WHERE name ILIKE '%o_t%'").fetchall()
    assert sorted(r.id for r in got) == sorted(r[0] for r in want)
    category = s.products.select("category").first().category
    got = catalog.search_products(s.products, category=category).count()
    assert got == s.products.where(F.col("category") == category).count()
    assert catalog.search_products(s.products, search="\\q").count() == \
        catalog.search_products(s.products, search="q").count()


def test_order_search_filters(s, duck):
    got = orders.search_orders(s.shop_orders, s.order_items, status="delivered", from_date="2025-06-01",
                               to_date="2025-12-31", tz="Europe/Berlin", email="MAIL",
                               min_amount=20, max_amount=500, start=0, end=9).collect()
    want = duck.sql("""
        SELECT id FROM shop_orders
        WHERE status = 'delivered' AND created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
          AND created_at <= TIMESTAMPTZ '2025-12-31 23:59:59 Europe/Berlin'
          AND email ILIKE '%MAIL%' AND total BETWEEN 20 AND 500
        ORDER BY created_at DESC, id LIMIT 10""").fetchall()
    assert _ids(got) == [r[0] for r in want]
    zero = orders.search_orders(s.shop_orders, s.order_items, min_amount=0, max_amount=0).count()
    assert zero == s.shop_orders.count()


def test_pages_join_up(s):
    a = orders.paginate(s.shop_orders, 0, 4).collect()
    b = orders.paginate(s.shop_orders, 5, 9).collect()
    both = orders.paginate(s.shop_orders, 0, 9).collect()
    assert_same_rows(a + b, both)
    assert orders.paginate(s.shop_orders, 10 ** 6, 10 ** 6 + 5).count() == 0


def test_transactions_by_range_and_type(s, duck):
    got = finance.search_transactions(s.ledger, "2025-09-01", "2025-09-30", "UTC", "refund").collect()
    want = duck.sql("""
        SELECT id FROM ledger WHERE type = 'refund'
          AND created_at >= TIMESTAMPTZ '2025-09-01 00:00:00+00'
          AND created_at <= TIMESTAMPTZ '2025-09-30 23:59:59+00'
        ORDER BY created_at DESC, id""").fetchall()
    assert [r.id for r in got] == [r[0] for r in want]


def test_summary_over_a_range_and_zone(spark, s, duck):
    got = finance.finance_summary(s.shop_orders, s.ledger, "2025-06-01", "2025-12-31", "America/New_York")
    o = duck.sql("""
        SELECT count(*), coalesce(sum(total) FILTER (WHERE status <> 'cancelled'), 0) FROM shop_orders
        WHERE created_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00'
          AND created_at <= TIMESTAMPTZ '2025-12-31 23:59:59 America/New_York'""").fetchall()[0]
    row = got.first()
    assert (row.order_count, row.gross) == (o[0], o[1])
