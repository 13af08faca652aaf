"""Runs over the whole store: the nightly snapshot and the erasure of deleted customers."""

from __future__ import annotations

import pytest

import models
from compare import assert_same_rows
from conftest import data_dir
from shopframe.operators import finance
from shopframe.plans import erasure, nightly
from shopframe.plans.orders import checkout_orders, replay_order_commands
from shopframe.session import new_run_dir
from shopframe.sources.schemas import FEEDS, STORE_TABLES
from shopframe.sources.store import Store

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", FOLDERS)
def test_the_next_snapshot(spark, scale):
    store = Store(spark, data_dir(scale))
    advanced = Store(spark, nightly.advance_store(spark, store, store, new_run_dir(spark, "night")))
    counts = {r.table_name: r for r in nightly.compare_stores(store, advanced).collect()}
    for name in STORE_TABLES:
        old, new = ({r["id"]: r for r in map(lambda r: r.asDict(), s.table(name).collect())} for s in (store, advanced))
        row = counts[name]
        assert (row.rows_before, row.rows_after) == (store.table(name).count(), advanced.table(name).count())
        assert (row.added, row.removed) == (len(new.keys() - old.keys()), len(old.keys() - new.keys()))
        assert row.changed == sum(old[k] != new[k] for k in old.keys() & new.keys())

    # Commands apply to the orders that the checkouts have just placed.
    placed = Store(spark, checkout_orders(spark, store, new_run_dir(spark, "placed")))
    both = store.replacing({name: placed.table(name) for name in ("shop_orders", "order_items")})
    replayed = Store(spark, replay_order_commands(spark, both, new_run_dir(spark, "replayed")))
    for name in ("shop_orders", "ledger", "order_status_log"):
        assert_same_rows(advanced.table(name).collect(), replayed.table(name).collect())
    profiles, _ = models.replay_account_rows(*(
        [r.asDict() for r in s.table(name).collect()] for s, name in ((store, "profiles"), (advanced, "order_status_log"), (store, "account_changes"))))
    assert_same_rows(advanced.profiles.select("id", "email", "is_admin", "status").collect(),
                     [(p["id"], p["email"], p["is_admin"], p["status"]) for p in profiles.values()])

    # A night without new rows changes nothing.
    quiet = store.replacing({name: store.table(name).limit(0) for name in FEEDS})
    again = Store(spark, nightly.advance_store(spark, advanced, quiet, new_run_dir(spark, "night")))
    assert all(r.added == r.removed == r.changed == 0 for r in nightly.compare_stores(advanced, again).collect())


@pytest.mark.parametrize("scale", FOLDERS)
def test_erasure(spark, scale):
    folder = data_dir(scale)
    store, out = Store(spark, folder), new_run_dir(spark, "erased")
    found = {tuple(r) for r in erasure.erase_customers(spark, store, out).collect()}

    def key(email):
        return (email or "").strip(models.WS).lower()

    profiles = models.read(folder, "profiles")
    gone = {p["id"] for p in profiles if p["deleted_at"]}
    emails = {key(p["email"]) for p in profiles if p["deleted_at"]} - {key(p["email"]) for p in profiles if not p["deleted_at"]} - {""}
    want = {("profiles", p["id"]) for p in profiles if p["id"] in gone and p["email"] is not None}
    want |= {("account_changes", str(c["seq"])) for c in models.read(folder, "account_changes") if c["user_id"] in gone and c["email"] is not None}
    for name, column in (("shop_orders", "id"), ("checkouts", "checkout_id")):
        want |= {(name, r[column]) for r in models.read(folder, name) if key(r["email"]) in emails}
    assert found == want and want

    erased = store.replacing({name: Store(spark, out).table(name) for name in ("profiles", "account_changes", "shop_orders", "checkouts")})
    for name in ("profiles", "account_changes", "shop_orders", "checkouts"):
        kept = [c for c in store.table(name).columns if c not in erasure.PERSONAL]
        assert_same_rows(erased.table(name).select(kept).collect(), store.table(name).select(kept).collect())
    assert finance.gross_revenue(erased.shop_orders).collect() == finance.gross_revenue(store.shop_orders).collect()
    assert erasure.erase_customers(spark, erased, new_run_dir(spark, "erased")).count() == 0
