"""Declared schemas of the raw tables and a reader that enforces them.

Reading with a declared schema (instead of trusting the files) keeps plans
stable across loads and lets Spark prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()
_DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BARS = _schema(
    ("symbol", _S), ("ts", _DATE), ("open", _D), ("high", _D), ("low", _D),
    ("close", _D), ("adj_close", _D), ("volume", _L), ("loaded_at", _TS),
)

TRADES = _schema(
    ("trade_id", _L), ("symbol", _S), ("venue_id", _L), ("ts", _TS),
    ("price", _D), ("size", _L), ("condition", _S), ("received_at", _TS),
)

INSTRUMENTS = _schema(
    ("instrument_id", _L), ("symbol", _S), ("name", _S), ("asset_class", _S),
    ("sector", _S), ("currency", _S), ("primary_venue_id", _L),
    ("lot_size", T.IntegerType()), ("listed_on", _DATE), ("delisted_on", _DATE),
)

VENUES = _schema(
    ("venue_id", _L), ("venue_code", _S), ("venue_name", _S), ("country", _S),
    ("timezone", _S), ("opened_on", _DATE), ("is_lit", T.BooleanType()),
)

SIGNAL_FEED = _schema(
    ("strategy", _S), ("symbol", _S), ("ts", _DATE), ("signal", T.IntegerType()),
    ("published_at", _TS),
)

STORES = _schema(
    ("store_id", _L), ("store_name", _S), ("region", _S), ("opened_on", _DATE),
    ("closed_on", _DATE),
)

SALES_ORDERS = _schema(
    ("order_id", _L), ("store_id", _L), ("channel", _S), ("order_ts", _TS),
    ("amount", T.DecimalType(12, 2)), ("status", _S), ("updated_at", _TS),
)

WIDE_FIELDS = ("open", "high", "low", "close", "adj_close", "volume")


def wide_bars_schema(tickers: list[str]) -> T.StructType:
    """Nested schema of a multi-symbol download: one struct member per ticker."""
    prices = T.StructType([T.StructField(t, _D, True) for t in tickers])
    volumes = T.StructType([T.StructField(t, _L, True) for t in tickers])
    return _schema(
        ("batch_id", _L), ("requested_at", _TS), ("period", _S), ("ts", _DATE),
        ("open", prices), ("high", prices), ("low", prices), ("close", prices),
        ("adj_close", prices), ("volume", volumes),
    )


SCHEMAS: dict[str, T.StructType] = {
    "bars": BARS,
    "trades": TRADES,
    "instruments": INSTRUMENTS,
    "venues": VENUES,
    "signal_feed": SIGNAL_FEED,
    "stores": STORES,
    "sales_orders": SALES_ORDERS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_wide_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read multi-symbol downloads with a declared nested schema.

    The watchlist (struct member names) is taken from the file footer, checked
    to be the same for every field, and then declared explicitly.
    """
    path = table_path(data_dir, "bars_wide")
    footer = spark.read.parquet(path).schema
    members = [f.name for f in footer["close"].dataType.fields]
    for field in WIDE_FIELDS:
        names = [f.name for f in footer[field].dataType.fields]
        if names != members:
            raise ValueError(f"bars_wide field {field} lists tickers {names}, expected {members}")
    return spark.read.schema(wide_bars_schema(members)).parquet(path)
