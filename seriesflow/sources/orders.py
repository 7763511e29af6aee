"""Sales order change log: current state of every order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions import canonical_channel
from seriesflow.sources import store
from seriesflow.sources.tables import read_table

ORDER_COLUMNS = ("order_id", "store_id", "channel", "order_ts", "amount", "status", "updated_at")


def version_order() -> F.Column:
    """Sort key of an order's versions; the greatest is the current one.

    The latest update wins, then the status last in the alphabet, then the
    largest amount (NULL lowest); the rest only makes the order total.  Stored
    rows have canonical channels, so raw spellings must not decide.
    """
    return F.struct("updated_at", "status", "amount", "store_id",
                    canonical_channel("channel").alias("channel"), "order_ts")


def resolve_orders(versions: DataFrame) -> DataFrame:
    """One current row per order from (possibly repeated) versions.

    Rows read back from the current-orders table carry ``version_rows``, the
    distinct raw versions seen so far for the order (a few per order); new
    log rows get their own.  Uniting the sets keeps ``versions`` exact
    however the log is batched or replayed.
    """
    own = F.array(_raw_struct())
    if "version_rows" in versions.columns:
        versions = versions.withColumn("version_rows", F.coalesce("version_rows", own))
    else:
        versions = versions.withColumn("version_rows", own)
    agg = versions.groupBy("order_id").agg(
        F.max(version_order()).alias("w"),
        F.array_distinct(F.flatten(F.collect_list("version_rows"))).alias("version_rows"),
    )
    return agg.select(
        "order_id",
        F.col("w.store_id").alias("store_id"),
        F.col("w.channel").alias("channel"),
        F.col("w.order_ts").alias("order_ts"),
        F.col("w.amount").alias("amount"),
        F.col("w.status").alias("status"),
        F.col("w.updated_at").alias("updated_at"),
        F.size("version_rows").cast("long").alias("versions"),
        "version_rows",
    )


def _raw_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS if c != "order_id"])


def current_orders(log: DataFrame) -> DataFrame:
    """Current orders from the change log: latest ``updated_at`` per order wins.

    ``versions`` counts the distinct rows of the order in the log, so exact
    repeats count once.
    """
    agg = log.groupBy("order_id").agg(
        F.max(version_order()).alias("w"),
        F.count_distinct(_raw_struct()).alias("versions"),
    )
    return agg.select(
        "order_id",
        F.col("w.store_id").alias("store_id"),
        F.col("w.channel").alias("channel"),
        F.col("w.order_ts").alias("order_ts"),
        F.col("w.amount").alias("amount"),
        F.col("w.status").alias("status"),
        F.col("w.updated_at").alias("updated_at"),
        F.col("versions").cast("long").alias("versions"),
    )


def read_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current orders from the change log stored in ``data_dir``."""
    return current_orders(read_table(spark, data_dir, "sales_orders"))


# Orders per partition of the current-orders table, by order id.
ORDER_BLOCK = 1_000_000


def order_block(df: DataFrame) -> F.Column:
    """Partition of the current-orders table: a block of consecutive order ids.

    Every version of an order shares its id, so an order never moves between
    partitions; when ids grow with time, a batch of recent changes falls into
    a few blocks and the merge rewrites only those.
    """
    return F.floor(df["order_id"] / F.lit(ORDER_BLOCK)).cast("long").cast("string")


def merge_orders(spark: SparkSession, store_path: str, log_rows: DataFrame,
                 version: int | None = None) -> DataFrame:
    """Merge change-log rows into the current-orders table at ``store_path``.

    The stored table keeps each order's distinct version rows (one small
    array per order) so that ``versions`` stays exact however the log is
    batched.  Only the order-id blocks the new rows fall in are rewritten.
    """
    return store.merge_into(spark, store_path, log_rows.select(*ORDER_COLUMNS),
                            resolve_orders, version, partition_by=order_block)


def sales_orders_merge(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                       order_table: str | None = None) -> DataFrame:
    """Apply the whole change log as upserts and return the current orders.

    The table at ``order_table`` keeps what earlier runs applied; without one, a
    new table is started.
    """
    from seriesflow.session import run_folder

    path = order_table or run_folder(spark, "current_orders", output_dir)
    merged = merge_orders(spark, path, read_table(spark, data_dir, "sales_orders"))
    return merged.select(*ORDER_COLUMNS, "versions")


# Reference SQL (DuckDB): latest updated_at per order, ties to the status last
# in alphabetical order, then the largest amount (NULL lowest); any remaining
# tie is broken by store, canonical channel and order time, as in the Spark job.
SALES_ORDERS_MERGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM sales_orders),
v AS (SELECT order_id, count(*) AS versions FROM d GROUP BY order_id),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                          ORDER BY updated_at DESC, status DESC, amount DESC NULLS LAST,
                                   store_id DESC NULLS LAST, lower(trim(channel)) DESC NULLS LAST,
                                   order_ts DESC NULLS LAST) AS rn
                     FROM d) r WHERE rn = 1)
SELECT order_id, store_id, lower(trim(channel)) AS channel, order_ts, amount, status, updated_at, versions
FROM w JOIN v USING (order_id)
"""

ORDER_STATE_STREAM_SQL = SALES_ORDERS_MERGE_SQL
