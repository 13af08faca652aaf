"""Runnable jobs over a store folder: each takes (spark, store_dir) and returns a DataFrame.

These are the named reports and maintenance jobs of the library with their
default parameters (whole tables, UTC). The operators they call take
DataFrames and parameters and can be used directly for other ranges, zones
or pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import (access, accounts, cart_prices, carts, catalog, checkout, commands, customers, feeds, finance,
                                 open_orders, orders, products, quality, reconciliation, reports, sales, saved_carts)
from shopframe.operators.feeds import FEED_NAMES
from shopframe.operators.paging import match_counts as count_listings
from shopframe.plans import erasure, nightly
from shopframe.plans import orders as order_plans
from shopframe.plans import sales as sales_plans
from shopframe.plans import store as store_plans
from shopframe.plans.publish import publish, publish_added, published
from shopframe.session import configure, new_run_dir
from shopframe.sources.csv_reports import read_csv
from shopframe.sources.csv_reports import write_csv as write_report
from shopframe.sources.schemas import STORE_TABLES
from shopframe.sources.store import Store, table_profile


def _store(spark: SparkSession, store_dir: str) -> Store:
    configure(spark)
    return Store(spark, store_dir)


# Finance -------------------------------------------------------------------

def finance_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """Headline finance figures over all orders and ledger rows: counts, gross, refunds, net,
    pending deposits, mismatches.
    """
    s = _store(spark, store_dir)
    return finance.finance_summary(s.shop_orders, s.ledger)


def gross_revenue(spark: SparkSession, store_dir: str) -> DataFrame:
    """Sum of order totals over orders that are not cancelled."""
    return finance.gross_revenue(_store(spark, store_dir).shop_orders)


def refunds_total(spark: SparkSession, store_dir: str) -> DataFrame:
    """Sum of refund amounts in the ledger."""
    return finance.refunds_total(_store(spark, store_dir).ledger)


def net_revenue(spark: SparkSession, store_dir: str) -> DataFrame:
    """Gross revenue, refunds and their difference."""
    s = _store(spark, store_dir)
    return finance.net_revenue(s.shop_orders, s.ledger)


def pending_payouts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Shipped or delivered cash-on-delivery orders whose cash has no deposit in the ledger."""
    s = _store(spark, store_dir)
    return finance.pending_payouts(s.shop_orders, s.ledger)


def pending_payout_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count and total of the orders awaiting a cash deposit."""
    s = _store(spark, store_dir)
    return finance.pending_payout_totals(s.shop_orders, s.ledger)


def payment_mismatches(spark: SparkSession, store_dir: str) -> DataFrame:
    """Orders whose status and payment status disagree, with the reason."""
    return finance.payment_mismatches(_store(spark, store_dir).shop_orders)


def revenue_by_day(spark: SparkSession, store_dir: str) -> DataFrame:
    """Revenue per UTC day."""
    return finance.revenue_by_day(_store(spark, store_dir).shop_orders)


def revenue_by_week(spark: SparkSession, store_dir: str) -> DataFrame:
    """Revenue per week, keyed by its Monday."""
    return finance.revenue_by_week(_store(spark, store_dir).shop_orders)


def revenue_by_month(spark: SparkSession, store_dir: str) -> DataFrame:
    """Revenue per month."""
    return finance.revenue_by_month(_store(spark, store_dir).shop_orders)


def revenue_share_of_peak(spark: SparkSession, store_dir: str) -> DataFrame:
    """Daily revenue as a percentage of the best day."""
    return finance.revenue_share_of_peak(_store(spark, store_dir).shop_orders, "day")


def revenue_quantiles_by_month(spark: SparkSession, store_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per month."""
    return finance.revenue_quantiles_by_month(_store(spark, store_dir).shop_orders)


def approx_distinct_buyers_by_day(spark: SparkSession, store_dir: str) -> DataFrame:
    """Approximate distinct buyer e-mails per day."""
    return finance.approx_distinct_buyers_by_day(_store(spark, store_dir).shop_orders)


def search_transactions(spark: SparkSession, store_dir: str) -> DataFrame:
    """All ledger rows, newest first."""
    return finance.search_transactions(_store(spark, store_dir).ledger)


def transaction_ledger(spark: SparkSession, store_dir: str) -> DataFrame:
    """Ledger rows with their order's customer name."""
    s = _store(spark, store_dir)
    return finance.transaction_ledger(s.ledger, s.shop_orders)


def order_balance_audit(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per order: paid, refunded and deposited amounts beside its statuses."""
    s = _store(spark, store_dir)
    return finance.order_balance_audit(s.shop_orders, s.ledger)


# Catalog -------------------------------------------------------------------

def search_products(spark: SparkSession, store_dir: str) -> DataFrame:
    """The whole catalog, newest first, with positions."""
    return catalog.search_products(_store(spark, store_dir).products)


def lookup_products(spark: SparkSession, store_dir: str) -> DataFrame:
    """Products named in the catalog edit feed, found or not."""
    s = _store(spark, store_dir)
    return catalog.lookup_products(s.product_changes, s.products)


def catalog_listing(spark: SparkSession, store_dir: str) -> DataFrame:
    """Display fields of every product card."""
    return catalog.catalog_listing(_store(spark, store_dir).products)


def product_categories(spark: SparkSession, store_dir: str) -> DataFrame:
    """Distinct non-empty categories."""
    return catalog.product_categories(_store(spark, store_dir).products)


def featured_products(spark: SparkSession, store_dir: str) -> DataFrame:
    """The eight newest featured products."""
    return catalog.featured_products(_store(spark, store_dir).products)


def product_sales_ranking(spark: SparkSession, store_dir: str) -> DataFrame:
    """Units and revenue per product over non-cancelled orders, ranked."""
    s = _store(spark, store_dir)
    return catalog.product_sales_ranking(s.order_items, s.shop_orders)


# Orders --------------------------------------------------------------------

def orders_with_items(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every order with its items nested."""
    s = _store(spark, store_dir)
    return orders.orders_with_items(s.shop_orders, s.order_items)


def search_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """All orders, newest first, with positions and items."""
    s = _store(spark, store_dir)
    return orders.search_orders(s.shop_orders, s.order_items)


def paginate(spark: SparkSession, store_dir: str, start: int = 0, end: int = 9) -> DataFrame:
    """The first admin order page: rows 0..9 of all orders, newest first."""
    return orders.paginate(_store(spark, store_dir).shop_orders, start, end)


def order_subtotals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Item subtotal of every order beside its stored total."""
    s = _store(spark, store_dir)
    return orders.order_subtotals(s.shop_orders, s.order_items)


def status_timeline(spark: SparkSession, store_dir: str) -> DataFrame:
    """Status changes per order, newest first, with the acting e-mail."""
    s = _store(spark, store_dir)
    return orders.status_timeline(s.order_status_log, s.profiles, s.shop_orders)


def order_transactions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Ledger rows per order, newest first, numbered."""
    s = _store(spark, store_dir)
    return orders.order_transactions(s.ledger, s.shop_orders)


def order_detail_view(spark: SparkSession, store_dir: str) -> DataFrame:
    """The admin page of every order: items, history and money movements."""
    s = _store(spark, store_dir)
    return orders.order_detail_view(s.shop_orders, s.order_items, s.order_status_log, s.profiles,
                                    s.ledger)


def recent_orders_per_user(spark: SparkSession, store_dir: str) -> DataFrame:
    """The twenty newest orders of each profile's e-mail."""
    s = _store(spark, store_dir)
    return orders.recent_orders_per_user(s.profiles, s.shop_orders, s.order_items)


def account_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Orders each profile sees on its account page."""
    s = _store(spark, store_dir)
    return orders.account_orders(s.profiles, s.shop_orders)


def match_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Unpaged counts and page counts of the four listings."""
    s = _store(spark, store_dir)
    return count_listings(spark, [
        ("products", 12, s.products),
        ("orders", 10, s.shop_orders),
        ("users", 10, s.profiles.where(F.col("deleted_at").isNull())),
        ("transactions", 15, s.ledger),
    ])


# Access --------------------------------------------------------------------

def _feeds(s: Store) -> dict[str, DataFrame]:
    return {name: s.table(name) for name in access.ACTOR_FEEDS}


def admin_flags(spark: SparkSession, store_dir: str) -> DataFrame:
    """Whether each actor in the change feeds is an admin."""
    s = _store(spark, store_dir)
    return access.admin_flags(_feeds(s), s.profiles)


def authorize_commands(spark: SparkSession, store_dir: str) -> DataFrame:
    """Whether each write request in the feeds is allowed."""
    s = _store(spark, store_dir)
    return access.authorize_commands(_feeds(s), s.profiles)


def visible_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """How many rows of five tables each profile may read."""
    s = _store(spark, store_dir)
    return access.visible_rows(s.profiles, s.products, s.payment_methods, s.order_status_log, s.ledger)


# Order command replay --------------------------------------------------------

def _validated(s: Store) -> DataFrame:
    return commands.validate_commands(s.order_commands, s.shop_orders, s.profiles)


def apply_status_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Final status of each order with accepted status commands."""
    return commands.apply_status_changes(_validated(_store(spark, store_dir)))


def append_status_log(spark: SparkSession, store_dir: str) -> DataFrame:
    """New status-log rows from accepted status commands; publishes the log with them."""
    s = _store(spark, store_dir)
    rows = commands.append_status_log(_validated(s))
    return publish_added(spark, s, "order_status_log", rows, new_run_dir(spark, "status-log")).drop("id")


def auto_payments(spark: SparkSession, store_dir: str) -> DataFrame:
    """Payments created on an order's first delivery; publishes the ledger with them."""
    s = _store(spark, store_dir)
    validated = _validated(s)
    rows = commands.auto_payments(validated, s.ledger).withColumn("type", F.lit("payment"))
    return publish_added(spark, s, "ledger", rows, new_run_dir(spark, "payments")).drop("id", "type")


def record_refunds(spark: SparkSession, store_dir: str) -> DataFrame:
    """Refund ledger rows from accepted refund commands; publishes the ledger and the refunded orders."""
    s = _store(spark, store_dir)
    validated = _validated(s)
    rows = commands.record_refunds(validated).withColumn("type", F.lit("refund"))
    refunded = commands.replay_orders_full(s.shop_orders, validated.where(F.col("kind") == "refund"))
    return publish_added(spark, s, "ledger", rows, new_run_dir(spark, "refunds"), shop_orders=refunded).drop("id", "type")


def record_payouts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Payout ledger rows from accepted payout commands; publishes the ledger with them."""
    s = _store(spark, store_dir)
    validated = _validated(s)
    rows = commands.record_payouts(validated).withColumn("type", F.lit("payout"))
    return publish_added(spark, s, "ledger", rows, new_run_dir(spark, "payouts")).drop("id", "type")


def status_notifications(spark: SparkSession, store_dir: str) -> DataFrame:
    """Customer e-mail for every accepted status change, published as the outbox."""
    rows = commands.status_notifications(_validated(_store(spark, store_dir)))
    return published(spark, publish(spark, {"outbox": rows}, new_run_dir(spark, "outbox")), "outbox")


# Sources -------------------------------------------------------------------

def load_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Row and column counts of a typed scan of every table."""
    return table_profile(spark, store_dir)


# Accounts --------------------------------------------------------------------

def search_users(spark: SparkSession, store_dir: str) -> DataFrame:
    """All profiles that are not soft-deleted, newest first, with positions."""
    return accounts.search_users(_store(spark, store_dir).profiles)


def user_directory(spark: SparkSession, store_dir: str) -> DataFrame:
    """Display row of every profile."""
    return accounts.user_directory(_store(spark, store_dir).profiles)


def provision_profiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """New profiles from first sign-ups of unknown accounts; publishes the profiles with them."""
    s = _store(spark, store_dir)
    rows = accounts.provision_profiles(s.account_changes, s.profiles)
    return publish_added(spark, s, "profiles", rows, new_run_dir(spark, "profiles"))


def apply_account_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Profiles after all account changes (without publishing)."""
    s = _store(spark, store_dir)
    return accounts.apply_account_changes(s.account_changes, s.profiles, s.order_status_log)


def set_admin_roles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Final admin flag of users whose role was changed."""
    s = _store(spark, store_dir)
    return accounts.set_admin_roles(s.account_changes, s.profiles, s.order_status_log)


def apply_profile_status(spark: SparkSession, store_dir: str) -> DataFrame:
    """Final status and soft-delete time after status changes."""
    s = _store(spark, store_dir)
    return accounts.apply_profile_status(s.account_changes, s.profiles, s.order_status_log)


def update_profile_emails(spark: SparkSession, store_dir: str) -> DataFrame:
    """E-mail changes and the orders each e-mail owns."""
    s = _store(spark, store_dir)
    return accounts.update_profile_emails(s.account_changes, s.profiles, s.order_status_log,
                                          s.shop_orders)


def purge_accounts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Purge requests: done or why not."""
    s = _store(spark, store_dir)
    return accounts.purge_accounts(s.account_changes, s.profiles, s.order_status_log)


# Carts and checkout ------------------------------------------------------------

def fold_carts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Current lines of every cart."""
    return carts.cart_lines(_store(spark, store_dir).cart_events)


def cart_totals(spark: SparkSession, store_dir: str) -> DataFrame:
    """Units and subtotal of every cart."""
    return carts.cart_totals(_store(spark, store_dir).cart_events)


def parse_cart_snapshots(spark: SparkSession, store_dir: str) -> DataFrame:
    """Lines of each checkout's saved cart."""
    return checkout.parse_cart_snapshots(_store(spark, store_dir).checkouts)


def validate_checkouts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every error of each checkout form."""
    return checkout.validate_checkouts(_store(spark, store_dir).checkouts)


def payment_method_options(spark: SparkSession, store_dir: str) -> DataFrame:
    """Payment methods with whether checkout may offer them."""
    return checkout.payment_method_options(_store(spark, store_dir).payment_methods)


def resolve_payment_method(spark: SparkSession, store_dir: str) -> DataFrame:
    """The payment method label each checkout stores."""
    s = _store(spark, store_dir)
    return checkout.resolve_payment_method(s.checkouts, s.payment_methods)


def place_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Orders placed from the valid checkouts; publishes orders, items and rejected checkouts."""
    return order_plans.place_orders(spark, _store(spark, store_dir), new_run_dir(spark, "placed-orders"))


def combine_order_lines(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stored order lines stacked with checkout cart lines."""
    s = _store(spark, store_dir)
    return checkout.combine_order_lines(s.order_items, s.checkouts)


# Catalog maintenance -------------------------------------------------------------

def image_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    """Images each catalog save produces."""
    return products.image_manifest(_store(spark, store_dir).product_changes)


def validate_products(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every error of each catalog save form."""
    return products.validate_products(_store(spark, store_dir).product_changes)


def upsert_products(spark: SparkSession, store_dir: str) -> DataFrame:
    """Catalog after the accepted saves, with the last save applied."""
    s = _store(spark, store_dir)
    return products.upsert_products(products.decide_changes(s.product_changes, s.profiles), s.products)


def delete_products(spark: SparkSession, store_dir: str) -> DataFrame:
    """Catalog deletes: done or why not; publishes the catalog without the deleted products."""
    s = _store(spark, store_dir)
    deletes = products.delete_products(s.product_changes, s.products, s.profiles, s.order_items)
    gone = deletes.where("deleted").select(F.col("product_id").alias("id"))
    publish(spark, {"products": s.products.join(gone, "id", "left_anti")}, new_run_dir(spark, "catalog-deletes"))
    return deletes


def apply_product_changes(spark: SparkSession, store_dir: str) -> DataFrame:
    """Publish the new catalog and the rejected changes to a new run folder; return the catalog."""
    out = store_plans.apply_product_changes(spark, _store(spark, store_dir),
                                            new_run_dir(spark, "product-changes"))
    return published(spark, out, "products").select(
        "id", "name", "price", "category", "stock", "featured", "images")


def apply_account_changes_published(spark: SparkSession, store_dir: str) -> DataFrame:
    """Publish the new profiles and the rejected changes; return the profiles."""
    out = store_plans.apply_account_changes(spark, _store(spark, store_dir),
                                            new_run_dir(spark, "account-changes"))
    return published(spark, out, "profiles").select(
        "id", "email", "is_admin", "status", "deleted_at", "created_at")


# Feeds and data quality ----------------------------------------------------------

def _change_feeds(s: Store) -> dict[str, DataFrame]:

    return {name: s.table(name) for name in FEED_NAMES}


def dedupe_feeds(spark: SparkSession, store_dir: str) -> DataFrame:
    """Deliveries per distinct event of the four change feeds."""
    return feeds.dedupe_feeds(_change_feeds(_store(spark, store_dir)))


def late_event_report(spark: SparkSession, store_dir: str) -> DataFrame:
    """Late events per change feed."""
    return feeds.late_event_report(_change_feeds(_store(spark, store_dir)))


def _store_tables(s: Store) -> dict[str, DataFrame]:

    return {name: s.table(name) for name in STORE_TABLES}


def check_constraints(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every broken constraint of the store tables."""
    return quality.check_constraints(_store_tables(_store(spark, store_dir)))


def ingest_store_snapshot(spark: SparkSession, store_dir: str) -> DataFrame:
    """Load the store tables, quarantine broken rows, publish clean tables; counts per table."""
    return store_plans.ingest_store_snapshot(spark, store_dir, new_run_dir(spark, "snapshot"))


# Reports -----------------------------------------------------------------------

def export_transactions(spark: SparkSession, store_dir: str) -> DataFrame:
    """Ledger rows as CSV report rows, also written as a CSV report."""
    s = _store(spark, store_dir)
    rows = reports.export_transactions(s.ledger, s.shop_orders)
    write_report(rows, f"{new_run_dir(spark, 'export')}/{reports.report_name('transactions')}")
    return rows


def export_revenue(spark: SparkSession, store_dir: str) -> DataFrame:
    """Daily revenue as CSV report rows, also written as a CSV report."""
    rows = reports.export_revenue(_store(spark, store_dir).shop_orders, "day")
    write_report(rows, f"{new_run_dir(spark, 'export')}/{reports.report_name('revenue', period='day')}")
    return rows


def finance_exports(spark: SparkSession, store_dir: str) -> DataFrame:
    """Write the transaction and revenue CSV reports; the transaction rows as written."""
    s = _store(spark, store_dir)
    return store_plans.finance_exports(spark, s.shop_orders, s.ledger,
                                       new_run_dir(spark, "finance-exports"))


def finance_dashboard(spark: SparkSession, store_dir: str) -> DataFrame:
    """The finance screen's headline figures; publishes them with its series, lists and ledger page."""
    s = _store(spark, store_dir)
    out = publish(spark, vars(reports.finance_dashboard(s.shop_orders, s.ledger)), new_run_dir(spark, "dashboard"))
    return published(spark, out, "summary")


def write_csv(spark: SparkSession, store_dir: str) -> DataFrame:
    """The ledger written as a CSV report and read back."""
    ledger = _store(spark, store_dir).ledger
    path = write_report(ledger, f"{new_run_dir(spark, 'csv')}/ledger")
    return read_csv(spark, path, ledger.columns)


# Order jobs that publish ------------------------------------------------------------

def replay_order_commands(spark: SparkSession, store_dir: str) -> DataFrame:
    """Replay the admin command feed and publish orders, log, ledger, rejects and outbox; the
    orders after it.
    """
    out = order_plans.replay_order_commands(spark, _store(spark, store_dir),
                                            new_run_dir(spark, "order-commands"))
    return order_plans.replayed_orders(spark, out)


def checkout_orders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Place new orders from checkouts and publish orders and items; one receipt row per placed
    order.
    """
    out = order_plans.checkout_orders(spark, _store(spark, store_dir), new_run_dir(spark, "checkout"))
    return published(spark, out, "receipts")


# Reconciliation ------------------------------------------------------------------

def refund_exposure_by_month(spark: SparkSession, store_dir: str) -> DataFrame:
    """Refunds per month, with the part on cancelled and on missing orders."""
    s = _store(spark, store_dir)
    return reconciliation.refund_exposure_by_month(s.ledger, s.shop_orders)


def cod_deposit_lag(spark: SparkSession, store_dir: str) -> DataFrame:
    """Hours from delivery to cash deposit per cash-on-delivery order."""
    s = _store(spark, store_dir)
    return reconciliation.cod_deposit_lag(s.shop_orders, s.order_status_log, s.ledger)


def stale_carts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Carts with lines left that have been idle for more than 30 days."""
    return carts.stale_carts(_store(spark, store_dir).cart_events)


def duplicate_buyer_emails(spark: SparkSession, store_dir: str) -> DataFrame:
    """E-mail spellings that differ only in case or blanks, with their orders and profiles."""
    s = _store(spark, store_dir)
    return accounts.duplicate_buyer_emails(s.shop_orders, s.profiles)


def abandoned_checkouts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per day: rejected checkouts never followed by a valid one for the same cart, and their value."""
    return checkout.abandoned_checkouts(_store(spark, store_dir).checkouts)


def refund_cap_breaches(spark: SparkSession, store_dir: str) -> DataFrame:
    """Orders whose accepted refunds add up to more than their total."""
    s = _store(spark, store_dir)
    return reconciliation.refund_cap_breaches(
        commands.validate_commands(s.order_commands, s.shop_orders, s.profiles))


def payment_method_mix_by_month(spark: SparkSession, store_dir: str) -> DataFrame:
    """Orders and revenue per stored payment method label and month."""
    s = _store(spark, store_dir)
    return reconciliation.payment_method_mix_by_month(s.shop_orders, s.payment_methods)


# Customers and sales -------------------------------------------------------------

def customer_value(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per customer, guests included: orders, gross, refunds, net, first and last purchase."""
    s = _store(spark, store_dir)
    return customers.customer_value(s.shop_orders, s.ledger, s.profiles)


def customer_retention(spark: SparkSession, store_dir: str) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months."""
    return customers.customer_retention(_store(spark, store_dir).shop_orders)


def also_bought(spark: SparkSession, store_dir: str) -> DataFrame:
    """The four products most often bought with each product."""
    s = _store(spark, store_dir)
    return sales.also_bought(s.order_items, s.shop_orders, s.products)


def restock_plan(spark: SparkSession, store_dir: str) -> DataFrame:
    """Days each product's stock lasts at the pace of the last 28 days, and units to reorder."""
    s = _store(spark, store_dir)
    return sales.restock_plan(s.products, s.shop_orders, s.order_items)


def fulfilment_times(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per month, how long orders take to be shipped and delivered."""
    s = _store(spark, store_dir)
    return sales.fulfilment_times(s.shop_orders, s.order_status_log)


def cart_conversion(spark: SparkSession, store_dir: str) -> DataFrame:
    """Weekly funnel from carts to submitted checkouts to placed orders."""
    s = _store(spark, store_dir)
    return sales.cart_conversion(s.cart_events, s.checkouts)


def saved_cart_drift(spark: SparkSession, store_dir: str) -> DataFrame:
    """Lines in which a saved cart differs from the cart rebuilt from clicks up to its submission."""
    s = _store(spark, store_dir)
    return saved_carts.saved_cart_drift(s.saved_carts, s.cart_events)


def cart_price_audit(spark: SparkSession, store_dir: str) -> DataFrame:
    """Lines of submitted carts at a price that the catalog never had."""
    s = _store(spark, store_dir)
    columns = ["checkout_id", "submitted_at", "cart_json"]
    carts_sent = s.checkouts.select(*columns).unionByName(s.saved_carts.select(*columns))
    return cart_prices.cart_price_audit(carts_sent, s.product_changes, s.products, s.profiles)


def sales_facts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Publish the sales table: each order's revenue and refunds spread over its lines."""
    return sales_plans.publish_sales_facts(spark, _store(spark, store_dir), new_run_dir(spark, "sales"))


# Open orders ---------------------------------------------------------------------

def order_backlog(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per day, how many orders were waiting when it ended, by stage, and their value."""
    s = _store(spark, store_dir)
    return open_orders.order_backlog(s.shop_orders, s.order_status_log)


def allocate_stock(spark: SparkSession, store_dir: str) -> DataFrame:
    """Stock given to the lines of open orders, oldest first, and which orders can be shipped in full."""
    s = _store(spark, store_dir)
    return open_orders.allocate_stock(s.shop_orders, s.order_items, s.products)


# Whole-store runs ------------------------------------------------------------------

def advance_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Apply every waiting feed, publish the next store snapshot and count what changed per table."""
    s = _store(spark, store_dir)
    out = nightly.advance_store(spark, s, s, new_run_dir(spark, "nightly"))
    return nightly.compare_stores(s, Store(spark, out))


def erase_customers(spark: SparkSession, store_dir: str) -> DataFrame:
    """Publish the store without the personal data of deleted customers; the rows that changed."""
    return erasure.erase_customers(spark, _store(spark, store_dir), new_run_dir(spark, "erasure"))
