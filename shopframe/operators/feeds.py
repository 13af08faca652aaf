"""Health of the change feeds: repeated deliveries and events that arrive late.

The four feeds carry a global arrival number ``seq``; a repeated delivery is
an identical row with the same seq. Client times ``ts`` can lag behind events
received earlier.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.operators.sequences import max_before

FEED_NAMES = ("order_commands", "cart_events", "account_changes", "product_changes")


def _stack(feeds: dict[str, DataFrame], *cols: str) -> DataFrame:
    out = None
    for name in FEED_NAMES:
        part = feeds[name].select(F.lit(name).alias("feed"), *cols)
        out = part if out is None else out.unionByName(part)
    return out


def dedupe_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct (feed, seq): how many times it was delivered, and its ts."""
    return (_stack(feeds, "seq", "ts").groupBy("feed", "seq")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.first("ts").alias("ts")))


def late_event_report(feeds: dict[str, DataFrame],
                      threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per feed: events, late events and the largest lag in whole seconds.

    An event is late when its ts is more than ``threshold`` before the
    greatest ts of the feed's earlier events (smaller seq). The running
    maximum is computed per seq range, so a whole feed is never one task.
    """
    events = _stack(feeds, "seq", "ts").distinct()
    micros = F.unix_micros(F.col("ts"))
    with_prior = max_before(events, ["feed"], "seq", micros, "_prior")
    lag = F.col("_prior") - micros
    late = F.col("_prior").isNotNull() & (lag > F.lit(int(threshold.total_seconds() * 1_000_000)))
    per_feed = with_prior.groupBy("feed").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late_events"),
        F.max(F.when(late, F.floor(lag / F.lit(1_000_000)))).alias("max_lag_seconds"))
    names = events.sparkSession.createDataFrame([(n,) for n in FEED_NAMES], "feed string")
    # Every feed gets a row, an empty one included.
    return names.join(per_feed, "feed", "left").select(
        "feed", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                  for c in ("events", "late_events", "max_lag_seconds")])


# Reference SQL (DuckDB) of the feed reports.

_FEEDS = """
WITH f AS (
  SELECT 'order_commands' AS feed, seq, ts FROM order_commands
  UNION ALL SELECT 'cart_events', seq, ts FROM cart_events
  UNION ALL SELECT 'account_changes', seq, ts FROM account_changes
  UNION ALL SELECT 'product_changes', seq, ts FROM product_changes)
"""

DEDUPE_FEEDS_SQL = _FEEDS + """
SELECT feed, seq, count(*) AS deliveries, any_value(ts) AT TIME ZONE 'UTC' AS ts
FROM f GROUP BY feed, seq
"""

LATE_EVENT_REPORT_SQL = _FEEDS + """,
d AS (SELECT DISTINCT feed, seq, ts FROM f),
p AS (SELECT d.*, max(ts) OVER (PARTITION BY feed ORDER BY seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d),
l AS (SELECT p.*, prior IS NOT NULL AND prior - ts > INTERVAL 1 HOUR AS late,
             epoch_us(prior) - epoch_us(ts) AS lag_us FROM p)
SELECT feed, count(*) AS events, count(*) FILTER (WHERE late) AS late_events,
       coalesce(max(lag_us // 1000000) FILTER (WHERE late), 0)::BIGINT AS max_lag_seconds
FROM l GROUP BY feed
"""
