"""Sales rollups from the current state of every order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions import canonical_channel, month_end, utc_date
from seriesflow.operators.windows import ordered
from seriesflow.sources.orders import version_order


def counted_orders(orders: DataFrame, key: str) -> DataFrame:
    """Completed current orders with an amount and a non-null series key."""
    return orders.filter((F.col("status") == "completed") & F.col("amount").isNotNull()
                         & F.col(key).isNotNull())


def sales_by(orders: DataFrame, keys: Sequence[str], monthly: bool) -> DataFrame:
    """Exact decimal sales and order counts per key and day (or month end).

    Partial aggregation runs before the exchange, so a store holding a large
    share of all orders is combined map-side.
    """
    day = utc_date("order_ts")
    ds = month_end(day) if monthly else day
    return (counted_orders(orders, keys[0])
            .groupBy(*keys, ds.alias("ds"))
            .agg(F.sum("amount").alias("y"), F.count(F.lit(1)).alias("orders")))


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Monthly sales and order counts per channel at month ends."""
    return sales_by(orders, ["channel"], monthly=True)


def channel_daily_sales(orders: DataFrame) -> DataFrame:
    """Daily sales and order counts per channel."""
    return sales_by(orders, ["channel"], monthly=False)


def store_monthly_sales(orders: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly sales per store with the store's name (NULL for an unlisted store)."""
    sales = sales_by(orders, ["store_id"], monthly=True)
    names = stores.select("store_id", "store_name")
    return (sales.join(names, "store_id", "left")
            .select("store_id", "ds", "store_name", "y", "orders"))


def monthly_sales_changes(log: DataFrame) -> DataFrame:
    """How every log row changed monthly sales, and in which month it became known.

    Each version of an order counts from the moment it was logged until the
    next one replaces it.  So a completed version adds its amount in the month
    of its own time, and takes it back in the month of the next version's.  The
    state of the log at any month end is the sum of all changes ``known`` by
    then, so all past states come from one pass.  Exact repeats cancel out.
    """
    order = ordered(["order_id"], version_order())
    known, replaced = month_end(utc_date("updated_at")), month_end(utc_date("until"))
    change = lambda month, sign: F.struct(month.alias("known"), (F.col("amount") * F.lit(sign)).cast("decimal(12,2)").alias("amount"),
                                          F.lit(sign).cast("long").alias("orders"))
    versions = log.withColumn("until", F.lead("updated_at").over(order)).withColumn("channel", canonical_channel("channel"))
    changes = (counted_orders(versions, "channel")
               .where(replaced.isNull() | (known < replaced))
               .select("channel", month_end(utc_date("order_ts")).alias("ds"),
                       F.inline(F.array(change(known, 1), change(replaced, -1)))))
    return (changes.where("known is not null").groupBy("channel", "ds", "known")
            .agg(F.sum("amount").alias("amount"), F.sum("orders").alias("orders")))


def sales_revisions(log: DataFrame) -> DataFrame:
    """Monthly sales as known when the month closed, as known now, and the difference."""
    closed = F.col("known") <= F.col("ds")
    zero = F.lit(0).cast("decimal(22,2)")
    y = lambda when: F.coalesce(F.sum(when).cast("decimal(22,2)"), zero)
    sides = monthly_sales_changes(log).groupBy("channel", "ds").agg(
        y(F.when(closed, F.col("amount"))).alias("y_at_close"),
        F.sum(F.when(closed, F.col("orders")).otherwise(0)).alias("orders_at_close"),
        y(F.col("amount")).alias("y_now"),
        F.sum("orders").alias("orders_now"))
    return (sides.where("orders_at_close > 0 or orders_now > 0")
            .withColumn("revision", (F.col("y_now") - F.col("y_at_close")).cast("decimal(23,2)")))


def known_histories(log: DataFrame, min_days: int) -> DataFrame:
    """The monthly sales history of each channel as known at each past month end, ``origin``.

    A month end is an origin if the history known then has a row for it and
    spans at least ``min_days``.
    """
    changes = monthly_sales_changes(log)
    origins = changes.select("channel", F.col("ds").alias("origin")).distinct()
    # One row per channel, month and month of change: the calendar bounds this join, not the log.
    histories = (changes.join(origins, "channel").where("ds <= origin and known <= origin")
                 .groupBy("channel", "origin", "ds")
                 .agg(F.sum("amount").cast("double").alias("y"), F.sum("orders").alias("orders"))
                 .where("orders > 0").drop("orders"))
    usable = (histories.groupBy("channel", "origin").agg(F.min("ds").alias("first"), F.max("ds").alias("last"))
              .where((F.col("last") == F.col("origin")) & (F.datediff("origin", "first") >= min_days)))
    return histories.join(usable.select("channel", "origin"), ["channel", "origin"])
