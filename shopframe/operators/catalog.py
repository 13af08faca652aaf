"""Catalog reads: search, lookups, display fields, categories, featured items, sales.

Values are taken as stored: categories 'Home', 'home' and 'Home ' are three
categories, and search terms keep '%' and '_' as wildcards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.text import contains_term, price_label, trim_param
from shopframe.operators.finance import is_revenue
from shopframe.operators.paging import newest_first, page
from shopframe.sources.schemas import SUM_MONEY


def thumbnail(images) -> "F.Column":
    """First image, or '' for an empty list (never an out-of-range error)."""
    return F.coalesce(F.get(images, 0), F.lit(""))


def search_products(products: DataFrame, featured: bool | None = None, category: str | None = None,
                    search: str | None = None, start: int | None = None,
                    end: int | None = None) -> DataFrame:
    """Featured flag, exact category and name term (any case), newest first, optionally paged."""
    rows = products
    if featured:
        rows = rows.where(F.col("featured"))
    if category:
        rows = rows.where(F.col("category") == category)
    term = trim_param(search)
    if term:
        rows = rows.where(contains_term(F.col("name"), term))
    rows = rows.select("id", "name", "price", "category", "featured", "created_at")
    return page(rows, newest_first(), start, end)


def lookup_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """For each distinct requested ``product_id``: whether it exists, and its fields."""
    ids = requests.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    found = products.select(F.col("id").alias("product_id"), "name", "price", "category", "stock",
                            F.lit(True).alias("found"))
    return (ids.join(found, "product_id", "left")
            .select("product_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
                    "name", "price", "category", "stock"))


def catalog_listing(products: DataFrame) -> DataFrame:
    """Card and detail-page fields of every product."""
    desc = F.col("description")
    return products.select(
        "id",
        thumbnail(F.col("images")).alias("thumbnail"),
        F.coalesce(F.size("images"), F.lit(0)).cast("int").alias("image_count"),
        price_label(F.col("price")).alias("price_label"),
        F.when(F.col("stock") <= 0, F.lit("Out of stock"))
        .otherwise(F.concat(F.col("stock").cast("string"), F.lit(" in stock"))).alias("stock_label"),
        F.when(F.col("featured"), F.lit("Best seller")).alias("badge"),
        F.when(desc.isNull() | (desc == ""), F.lit("No description yet.")).otherwise(desc)
        .alias("description_text"))


def product_categories(products: DataFrame) -> DataFrame:
    """Distinct non-empty categories, ascending by code point."""
    return (products.where(F.col("category") != "").select("category").distinct()
            .orderBy("category"))


def featured_products(products: DataFrame, limit: int = 8) -> DataFrame:
    """The newest featured products; rank 1 is the home page hero."""
    top = (products.where(F.col("featured")).orderBy(*newest_first()).limit(limit)
           .select("id", "name", "price", "created_at", thumbnail(F.col("images")).alias("thumbnail")))
    # At most ``limit`` rows reach this window.
    rank = F.row_number().over(Window.orderBy(*newest_first())).cast("int")
    return (top.withColumn("rank", rank)
            .select("rank", (F.col("rank") == 1).alias("hero"), "id", "name", "price", "thumbnail"))


def product_sales_ranking(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units and item revenue per product over non-cancelled orders, ranked by units.

    Items are reduced per (product, order) before the join to the orders, and
    per product after it, so a best seller on a large share of items is
    combined inside each partition instead of in one task.
    """
    lines = (order_items.where(F.col("product_id").isNotNull())
             .groupBy("product_id", "order_id")
             .agg(F.sum("quantity").cast("long").alias("units"),
                  F.sum(F.col("quantity") * F.col("price")).alias("revenue")))
    live = orders.where(is_revenue(F.col("status"))).select(F.col("id").alias("order_id"))
    per_product = (lines.join(live, "order_id", "left_semi")
                   .groupBy("product_id")
                   .agg(F.sum("units").cast("long").alias("units"),
                        F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
                        F.count(F.lit(1)).alias("order_count")))
    order = [F.col("units").desc(), F.col("revenue").desc(), F.col("product_id").asc()]
    from shopframe.operators.paging import number_rows

    return (number_rows(per_product, order, "rank", base=1)
            .select("product_id", "units", "revenue", "order_count", F.col("rank").cast("int")))


# Reference SQL (DuckDB) of the reports above with default parameters.

SEARCH_PRODUCTS_SQL = """
SELECT id, name, price, category, featured, created_at AT TIME ZONE 'UTC' AS created_at,
       (row_number() OVER (ORDER BY created_at DESC, id) - 1)::BIGINT AS position
FROM products
"""

LOOKUP_PRODUCTS_SQL = """
WITH r AS (SELECT DISTINCT product_id FROM product_changes WHERE product_id IS NOT NULL)
SELECT r.product_id, p.id IS NOT NULL AS found, p.name, p.price, p.category, p.stock
FROM r LEFT JOIN products p ON p.id = r.product_id
"""

CATALOG_LISTING_SQL = """
SELECT id,
       coalesce(images[1], '') AS thumbnail,
       coalesce(len(images), 0)::INT AS image_count,
       '$' || CAST(price AS VARCHAR) AS price_label,
       CASE WHEN stock <= 0 THEN 'Out of stock' ELSE CAST(stock AS VARCHAR) || ' in stock' END AS stock_label,
       CASE WHEN featured THEN 'Best seller' END AS badge,
       CASE WHEN description IS NULL OR description = '' THEN 'No description yet.' ELSE description END
         AS description_text
FROM products
"""

PRODUCT_CATEGORIES_SQL = """
SELECT DISTINCT category FROM products WHERE category <> '' ORDER BY category
"""

FEATURED_PRODUCTS_SQL = """
WITH f AS (
  SELECT id, name, price, coalesce(images[1], '') AS thumbnail,
         row_number() OVER (ORDER BY created_at DESC, id) AS r
  FROM products WHERE featured)
SELECT r::INT AS rank, r = 1 AS hero, id, name, price, thumbnail FROM f WHERE r <= 8 ORDER BY r
"""

PRODUCT_SALES_RANKING_SQL = """
WITH i AS (
  SELECT i.* FROM order_items i JOIN shop_orders o ON o.id = i.order_id
  WHERE o.status <> 'cancelled' AND i.product_id IS NOT NULL),
g AS (
  SELECT product_id, sum(quantity)::BIGINT AS units, sum(quantity * price)::DECIMAL(38,2) AS revenue,
         count(DISTINCT order_id) AS order_count
  FROM i GROUP BY product_id)
SELECT product_id, units, revenue, order_count,
       (row_number() OVER (ORDER BY units DESC, revenue DESC, product_id))::INT AS rank
FROM g
"""
