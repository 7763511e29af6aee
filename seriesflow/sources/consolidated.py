"""One complete daily bar per symbol: the vendor's, or where it has none, one made of trade prints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.operators.cleaning import drop_incomplete_rows
from seriesflow.operators.quality import failed_check
from seriesflow.session import run_folder
from seriesflow.sources.bars import CURRENT_BARS_SQL, read_current_bars
from seriesflow.sources.store import write_table
from seriesflow.sources.trades import TRADES_TO_DAILY_BARS_SQL, read_trade_bars

COLUMNS = ("symbol", "ts", "open", "high", "low", "close", "adj_close", "volume", "source")

#: A print bar this many times above or below its neighbour's close is a mistake.
FARTHEST = 10


def consolidate(vendor: DataFrame, prints: DataFrame) -> DataFrame:
    """All bars of both sources, one per symbol and ts, with a column ``mistaken``.

    Vendor bars without gaps and with possible prices come first.  A print bar
    takes its adjustment from the neighbour: the last such vendor bar before
    it, else the first one after it.
    """
    usable = drop_incomplete_rows(vendor).where(failed_check().isNull()).withColumn("source", F.lit("vendor"))
    filled = prints.withColumns({"adj_close": F.lit(None).cast("double"), "source": F.lit("prints")})
    bar = F.struct(*COLUMNS[2:])
    # "vendor" sorts after "prints".
    bars = (usable.select(*COLUMNS).unionByName(filled.select(*COLUMNS))
            .groupBy("symbol", "ts").agg(F.max_by(bar, "source").alias("bar")).select("symbol", "ts", "bar.*"))
    days = Window.partitionBy("symbol").orderBy("ts")
    known = F.when(F.col("source") == "vendor", F.struct("close", "adj_close"))
    near = F.coalesce(F.last(known, True).over(days.rowsBetween(Window.unboundedPreceding, 0)),
                      F.first(known, True).over(days.rowsBetween(0, Window.unboundedFollowing)))
    far = (F.col("high") > FARTHEST * F.col("near.close")) | (F.col("low") < F.col("near.close") / FARTHEST)
    adjusted = F.coalesce(F.col("close") * F.col("near.adj_close") / F.col("near.close"), F.col("close"))
    return (bars.withColumn("near", near)
            .withColumns({"mistaken": F.coalesce((F.col("source") == "prints") & far, F.lit(False)),
                          "adj_close": F.coalesce("adj_close", adjusted)})
            .select(*COLUMNS, "mistaken"))


def consolidated_daily_bars(spark: SparkSession, data_dir: str, bar_table: str | None = None,
                            output_dir: str | None = None) -> DataFrame:
    """Close the vendor's gaps with bars rolled up from trade prints.

    Writes one table, partitioned by ``mistaken``: print bars far off the
    vendor's prices are kept there for inspection and are not returned.
    """
    folder = run_folder(spark, "consolidated_daily_bars", output_dir)
    bars = consolidate(read_current_bars(spark, data_dir, bar_table), read_trade_bars(spark, data_dir))
    bars.write.partitionBy("mistaken").parquet(f"{folder}/bars")
    stored = spark.read.schema(bars.schema).parquet(f"{folder}/bars")
    return stored.where("not mistaken").select(*COLUMNS)


# Reference SQL (DuckDB).
CONSOLIDATED_DAILY_BARS_SQL = f"""WITH current_bars AS ({CURRENT_BARS_SQL}), prints AS ({TRADES_TO_DAILY_BARS_SQL}),
vendor AS (SELECT symbol, ts, open, high, low, close, adj_close, volume FROM current_bars
           WHERE volume IS NOT NULL AND least(open, high, low, close, adj_close) > 0 AND open IS NOT NULL AND high IS NOT NULL
             AND low IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL AND high >= low
             AND open BETWEEN low AND high AND close BETWEEN low AND high),
gaps AS (SELECT p.* FROM prints p ANTI JOIN vendor v ON p.symbol = v.symbol AND p.ts = v.ts),
near AS (SELECT g.*, coalesce(b.close, a.close) AS c, coalesce(b.adj_close, a.adj_close) AS ac
         FROM gaps g ASOF LEFT JOIN vendor b ON g.symbol = b.symbol AND g.ts > b.ts
                     ASOF LEFT JOIN vendor a ON g.symbol = a.symbol AND g.ts < a.ts)
SELECT *, 'vendor' AS source FROM vendor UNION ALL
SELECT symbol, ts, open, high, low, close, coalesce(close * ac / c, close), volume, 'prints'
FROM near WHERE c IS NULL OR (high <= 10 * c AND low >= c / 10)"""
