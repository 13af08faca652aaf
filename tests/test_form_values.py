"""Numbers typed into the product form, search terms with backslashes, and carts idle for a little over the limit."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopframe.functions.text import contains_term
from shopframe.operators import carts
from shopframe.sources.schemas import CART_EVENTS


@pytest.mark.parametrize("term,text,found", [
    ("\\\\a", "x\\ay", True), ("\\\\a", "xay", False), ("a\\\\", "a\\", True), ("\\a", "xay", True),
    ("a\\", "a", True), ("5\\%", "5%", True), ("5\\%", "50", False), ("5%", "50", True)])
def test_backslashes_in_search_terms(spark, term, text, found):
    rows = spark.createDataFrame([(text,)], "text string")
    assert rows.select(contains_term(rows.text, term)).first()[0] is found


def test_a_cart_idle_seconds_over_the_limit_is_stale(spark):
    newest = dt.datetime(2026, 5, 31, 12)
    idle = {1: dt.timedelta(days=30, seconds=20), 2: dt.timedelta(days=30), 3: dt.timedelta(0)}
    events = spark.createDataFrame([(k, newest - gone, k, "add", "p", "Thing", Decimal("1.00"), "", None)
                                    for k, gone in idle.items()], CART_EVENTS)
    assert [r.cart_id for r in carts.stale_carts(events).collect()] == [1]
