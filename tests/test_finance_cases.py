"""Finance and order-state rules on small tables.

All names, e-mails, tokens and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopframe.operators import commands, finance
from shopframe.sources.schemas import LEDGER, ORDER_STATUSES, SHOP_ORDERS

ORDER_COLS = "id string, total decimal(18,2), status string, payment_status string, payment_method string, created_at timestamp"


def orders(spark, rows):
    data = [(i, Decimal(str(t)), s, p, m, dt.datetime.fromisoformat(c)) for i, t, s, p, m, c in rows]
    return spark.createDataFrame(data, ORDER_COLS)


def ledger(spark, rows):
    return spark.createDataFrame(
        [(f"t{n}", o, t, Decimal(str(a))) for n, (o, t, a) in enumerate(rows)],
        "id string, order_id string, type string, amount decimal(18,2)").withColumn(
        "created_at", F.lit(dt.datetime(2026, 8, 10)).cast("timestamp"))


CASH = "Cash on delivery"


def test_one_quarter_of_a_small_shop(spark):
    """Every headline figure of seven orders, each chosen for one rule."""
    o = orders(spark, [
        ("settled", "12.40", "delivered", "paid", CASH, "2025-11-30T23:59:59"),
        ("owed", "7.05", "delivered", "paid", CASH, "2025-12-01T00:00:00"),
        ("on_the_way", "310.00", "shipped", "unpaid", CASH, "2025-12-24T18:30:00"),
        ("by_card", "99.99", "shipped", "paid", "Card", "2025-12-31T23:30:00"),
        ("odd_status", "1.01", "Cancelled ", "unpaid", CASH, "2026-01-01T00:30:00"),
        ("dropped", "5000.00", "cancelled", "paid", CASH, "2026-01-02T09:00:00"),
        ("returned", "45.50", "refunded", "paid", "Card", "2026-01-03T09:00:00"),
    ]).withColumn("customer_name", F.lit("Someone"))
    t = ledger(spark, [("settled", "payout", "0.40"), ("returned", "refund", "45.50"), ("returned", "refund", "0.01"),
                       ("by_card", "payment", "99.99"), ("nobody", "refund", "3.00")])
    # All but the one order that is exactly 'cancelled' count as revenue.
    assert finance.gross_revenue(o).first().gross == Decimal("475.95")
    assert finance.refunds_total(t).first().refunds == Decimal("48.51")
    assert {r.id for r in finance.pending_payouts(o, t).collect()} == {"owed", "on_the_way"}
    assert finance.pending_payout_totals(o, t).first().pending_total == Decimal("317.05")
    assert {r.id for r in finance.payment_mismatches(o).collect()} == {"dropped", "returned"}
    assert {r.key: r.total for r in finance.revenue_by_month(o).collect()} == {
        "2025-11": Decimal("12.40"), "2025-12": Decimal("417.04"), "2026-01": Decimal("46.51")}
    days = [r.key for r in finance.revenue_by_day(o).collect()]
    assert days == sorted(days) and "2026-01-02" not in days


def test_figures_of_nothing_are_zero(spark):
    assert finance.gross_revenue(orders(spark, [])).first().gross == 0
    assert finance.refunds_total(ledger(spark, [])).first().refunds == 0


def test_status_domain_and_payment_effect(spark):
    df = spark.createDataFrame([(s,) for s in [*ORDER_STATUSES, "new", "", "DELIVERED"]], "s string")
    got = {r.s: (r.valid, r.effect) for r in df.select(
        "s", commands.is_valid_status(F.col("s")).alias("valid"),
        commands.payment_effect(F.col("s")).alias("effect")).collect()}
    assert list(ORDER_STATUSES) == ["pending", "processing", "shipped", "delivered", "cancelled", "refunded"]
    for s in ORDER_STATUSES:
        assert got[s] == (True, "paid" if s == "delivered" else None)
    for s in ["new", "", "DELIVERED"]:
        assert got[s][0] is False


def test_week_keys_start_on_monday(spark):
    o = orders(spark, [("a", 1, "delivered", "paid", "COD", "2026-08-02T12:00:00"),
                       ("b", 1, "delivered", "paid", "COD", "2026-08-03T12:00:00"),
                       ("c", 1, "delivered", "paid", "COD", "2027-01-01T12:00:00")])
    keys = [r.key for r in finance.revenue_by_week(o).collect()]
    assert keys == ["2026-07-27", "2026-08-03", "2026-12-28"]


def test_range_end_is_last_whole_second(spark):
    o = orders(spark, [("a", 1, "delivered", "paid", "COD", "2026-08-05T23:59:59.000"),
                       ("b", 1, "delivered", "paid", "COD", "2026-08-05T23:59:59.500"),
                       ("c", 1, "delivered", "paid", "COD", "2026-08-01T00:00:00")])
    got = finance.payment_mismatches(o.withColumn("payment_status", F.lit("unpaid")),
                                     "2026-08-01", "2026-08-05")
    assert sorted(r.id for r in got.collect()) == ["a", "c"]


def test_local_zone_buckets_and_bounds(spark):
    o = orders(spark, [("a", 10, "delivered", "paid", "COD", "2026-08-01T03:00:00")])
    assert [r.key for r in finance.revenue_by_day(o, tz="America/New_York").collect()] == ["2026-07-31"]
    # 'to' 2026-07-31 ends at 23:59:59 New York time, which is after 03:00 UTC on 08-01.
    kept = finance.revenue_by_day(o, None, "2026-07-31", tz="America/New_York").collect()
    assert len(kept) == 1


def test_any_payout_settles_the_order(spark):
    o = orders(spark, [("a", 100, "delivered", "paid", "Cash on delivery", "2026-08-01")])
    o = o.withColumn("customer_name", F.lit("x"))
    assert finance.pending_payouts(o, ledger(spark, [("a", "payout", 1)])).count() == 0


def test_payout_after_the_range_leaves_order_pending(spark):
    o = orders(spark, [("a", 100, "delivered", "paid", "Cash on delivery", "2026-08-01")])
    o = o.withColumn("customer_name", F.lit("x"))
    late = ledger(spark, [("a", "payout", 100)])  # dated 2026-08-10
    assert finance.pending_payouts(o, late, "2026-08-01", "2026-08-05").count() == 1
    assert finance.pending_payouts(o, late, "2026-08-01", "2026-08-05", payout_scope="all").count() == 0
    assert finance.pending_payouts(o, late).count() == 0


def _store_orders(spark, rows):
    base = [(i, "Ann", "ann@example.test", "1", "Main St", "Cash on delivery", st, Decimal(t),
             "tok-" + i, dt.datetime(2026, 8, 1), ps, dt.datetime(2026, 8, 1)) for i, st, t, ps in rows]
    return spark.createDataFrame(base, SHOP_ORDERS)


def _commands(spark, rows):
    schema = "seq long, ts timestamp, actor_id string, order_id string, kind string, status string, amount decimal(18,2), note string"
    data = [(seq, dt.datetime(2026, 8, 2, 0, 0, seq), actor, o, kind, st,
             None if amt is None else Decimal(str(amt)), None) for seq, actor, o, kind, st, amt in rows]
    return spark.createDataFrame(data, schema)


def _profiles(spark):
    schema = "id string, email string, is_admin boolean, created_at timestamp, status string, deleted_at timestamp"
    return spark.createDataFrame([("admin", "boss@example.test", True, dt.datetime(2025, 1, 1), "active", None),
                                  ("user", "u@example.test", False, dt.datetime(2025, 1, 1), "active", None)],
                                 schema)


def test_deliver_refund_ship_deliver(spark):
    o = _store_orders(spark, [("o1", "pending", "100.00", "unpaid")])
    cmds = _commands(spark, [(1, "admin", "o1", "status", "delivered", None),
                             (2, "admin", "o1", "refund", None, 30),
                             (3, "admin", "o1", "status", "shipped", None),
                             (4, "admin", "o1", "status", "delivered", None)])
    v = commands.validate_commands(cmds, o, _profiles(spark))
    final = commands.replay_orders(o, v).first()
    assert (final.status, final.payment_status) == ("delivered", "paid")
    empty = spark.createDataFrame([], LEDGER)
    assert commands.auto_payments(v, empty).count() == 1
    assert commands.record_refunds(v).count() == 1
    assert commands.append_status_log(v).count() == 3


def test_two_refunds_above_half_are_both_accepted(spark):
    o = _store_orders(spark, [("o1", "delivered", "100.00", "paid")])
    cmds = _commands(spark, [(1, "admin", "o1", "refund", None, 80), (2, "admin", "o1", "refund", None, 80)])
    v = commands.validate_commands(cmds, o, _profiles(spark))
    assert commands.record_refunds(v).count() == 2
    assert commands.replay_orders(o, v).first().payment_status == "refunded"


def test_command_rejections_in_order(spark):
    o = _store_orders(spark, [("o1", "pending", "100.00", "unpaid")])
    cmds = _commands(spark, [(1, "user", "o1", "status", "shipped", None),
                             (2, None, "o1", "status", "shipped", None),
                             (3, "admin", "o1", "status", "Delivered", None),
                             (4, "admin", "zz", "status", "shipped", None),
                             (5, "admin", "zz", "status", "new", None),
                             (6, "admin", "o1", "refund", None, None),
                             (7, "admin", "o1", "payout", None, -1),
                             (8, "admin", "o1", "payout", None, 0),
                             (8, "admin", "o1", "payout", None, 0)])
    v = commands.validate_commands(cmds, o, _profiles(spark))
    got = {r.seq: r.reason for r in v.select("seq", "reason").collect()}
    assert got == {1: "forbidden", 2: "forbidden", 3: "invalid status", 4: "order not found",
                   5: "invalid status", 6: "invalid amount", 7: "invalid amount", 8: None}


@pytest.mark.parametrize("value,valid", [
    ("a@b.c", True), ("a@@b.c", True), ("a@b", False), ("a b@c.d", False),
    (" a@b.c ", True), ("\u00a0a@b.c\u2003", True), ("a\u200b@b.c", True), ("a\u00a0b@c.d", False)])
def test_email_shape(spark, value, valid):
    from shopframe.functions.text import is_email

    assert spark.createDataFrame([(value,)], "e string").select(is_email(F.col("e"))).first()[0] is valid


def test_plain_numbers_and_labels(spark):
    from shopframe.functions.text import plain_number, price_label, short_id

    df = spark.createDataFrame([(Decimal("150.00"), Decimal("1234.50"), "abcdef123")],
                               "a decimal(18,2), b decimal(18,2), id string")
    row = df.select(plain_number(F.col("a")), plain_number(F.col("b")), price_label(F.col("b")),
                    short_id(F.col("id")), plain_number(F.lit(Decimal("0.00")))).first()
    assert tuple(row) == ("150", "1234.5", "$1234.50", "ABCDEF12", "0")


def test_strict_mode_adds_the_screen_checks(spark):
    o = _store_orders(spark, [("o1", "pending", "100.00", "unpaid")])
    cmds = _commands(spark, [(1, "admin", "o1", "status", "pending", None),
                             (2, "admin", "o1", "status", "shipped", None),
                             (3, "admin", "o1", "status", "shipped", None),
                             (4, "admin", "o1", "refund", None, 0),
                             (5, "admin", "o1", "refund", None, 101),
                             (6, "admin", "o1", "refund", None, 100),
                             (7, "admin", "o1", "payout", None, 0)])
    v = commands.validate_commands(cmds, o, _profiles(spark), strict=True)
    got = {r.seq: r.reason for r in v.select("seq", "reason").collect()}
    assert got == {1: "unchanged status", 2: None, 3: "unchanged status", 4: "invalid amount",
                   5: "invalid amount", 6: None, 7: "invalid amount"}
    loose = commands.validate_commands(cmds, o, _profiles(spark))
    assert loose.where("reason IS NULL").count() == 7


def test_url_file_names_and_header_tokens(spark):
    from shopframe.functions.text import header_token, url_file_name

    df = spark.createDataFrame(
        [("https://x.test/a/b/photo.png?w=200", '{"x-receipt-token": "abc"}'),
         ("https://x.test/a/", "{}"), ("plain.jpg", "not json"), (None, None)],
        "url string, headers string")
    got = [tuple(r) for r in df.select(url_file_name(F.col("url")), header_token(F.col("headers"))).collect()]
    assert got == [("photo.png", "abc"), ("image.jpg", ""), ("plain.jpg", ""), ("image.jpg", "")]
