"""Sales jobs: monthly and daily rollups and the monthly calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesflow.operators.calendar import future_month_ends
from seriesflow.operators.sales import channel_daily_sales, monthly_sales, sales_revisions, store_monthly_sales
from seriesflow.sources.orders import SALES_ORDERS_MERGE_SQL as _ORDERS
from seriesflow.sources.orders import read_current_orders
from seriesflow.sources.tables import read_table


def monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per channel at month ends."""
    return monthly_sales(read_current_orders(spark, data_dir))


def channel_daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per channel."""
    return channel_daily_sales(read_current_orders(spark, data_dir))


def store_monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per store at month ends."""
    return store_monthly_sales(read_current_orders(spark, data_dir),
                               read_table(spark, data_dir, "stores"))


def future_month_ends_job(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Monthly forecast calendar per channel."""
    return future_month_ends(monthly_sales_job(spark, data_dir), ["channel"], n)


def monthly_sales_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and month, sales as known when the month closed against sales as known now.

    An order logged after its month had closed counts only now; one cancelled or
    refunded after it counts only at the close.
    """
    return sales_revisions(read_table(spark, data_dir, "sales_orders"))


# Reference SQL (DuckDB) over the current orders.
_COUNTED = f"""WITH cur AS ({_ORDERS}),
counted AS (SELECT *, CAST(timezone('UTC', order_ts) AS DATE) AS day FROM cur
            WHERE status = 'completed' AND amount IS NOT NULL)"""

MONTHLY_SALES_SQL = f"""{_COUNTED}
SELECT channel, last_day(day) AS ds, sum(amount) AS y, count(*) AS orders
FROM counted WHERE channel IS NOT NULL GROUP BY channel, last_day(day)"""

CHANNEL_DAILY_SALES_SQL = f"""{_COUNTED}
SELECT channel, day AS ds, sum(amount) AS y, count(*) AS orders
FROM counted WHERE channel IS NOT NULL GROUP BY channel, day"""

STORE_MONTHLY_SALES_SQL = f"""{_COUNTED},
m AS (SELECT store_id, last_day(day) AS ds, sum(amount) AS y, count(*) AS orders
      FROM counted WHERE store_id IS NOT NULL GROUP BY store_id, last_day(day))
SELECT m.store_id, ds, s.store_name, y, orders FROM m LEFT JOIN stores s USING (store_id)"""

FUTURE_MONTH_ENDS_SQL = f"""WITH m AS ({MONTHLY_SALES_SQL})
SELECT channel, ds, 'history' AS segment FROM m
UNION ALL
SELECT channel, last_day(CAST(last_ds + INTERVAL 1 DAY + (i - 1) * INTERVAL 1 MONTH AS DATE)) AS ds,
       'future' AS segment
FROM (SELECT channel, max(ds) AS last_ds FROM m GROUP BY channel) l, generate_series(1, 12) g(i)"""

# At each close, the greatest version logged before it counts.
MONTHLY_SALES_REVISIONS_SQL = f"""WITH now AS ({MONTHLY_SALES_SQL}),
days AS (SELECT *, CAST(timezone('UTC', order_ts) AS DATE) AS day, CAST(timezone('UTC', updated_at) AS DATE) AS logged
         FROM sales_orders),
closes AS (SELECT DISTINCT last_day(day) AS ds FROM days),
state AS (SELECT *, row_number() OVER (PARTITION BY order_id, closes.ds
                      ORDER BY updated_at DESC, status DESC, amount DESC NULLS LAST, store_id DESC NULLS LAST,
                               lower(trim(channel)) DESC NULLS LAST, order_ts DESC NULLS LAST) AS rn
          FROM days JOIN closes ON logged <= closes.ds),
at_close AS (SELECT lower(trim(channel)) AS channel, ds, sum(amount) AS y, count(*) AS orders
             FROM state WHERE rn = 1 AND last_day(day) = ds AND status = 'completed' AND amount IS NOT NULL
               AND channel IS NOT NULL
             GROUP BY lower(trim(channel)), ds)
SELECT coalesce(c.channel, n.channel) AS channel, coalesce(c.ds, n.ds) AS ds,
       coalesce(c.y, 0) AS y_at_close, coalesce(c.orders, 0) AS orders_at_close,
       coalesce(n.y, 0) AS y_now, coalesce(n.orders, 0) AS orders_now, coalesce(n.y, 0) - coalesce(c.y, 0) AS revision
FROM at_close c FULL OUTER JOIN now n ON c.channel = n.channel AND c.ds = n.ds"""
