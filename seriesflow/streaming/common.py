"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesflow.sources import store
from seriesflow.sources.tables import SCHEMAS

VERSION = "_version"


def read_feed(spark: SparkSession, table: str, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files of a raw feed folder with the table's declared schema."""
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def run_until_caught_up(stream: DataFrame, process: Callable[[DataFrame, int], None],
                        checkpoint: str) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop.

    Rerunning with the same ``checkpoint`` resumes after the last completed
    batch; new files are picked up, consumed files are not reread.
    """
    query = (stream.writeStream
             .foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def latest_per_key(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Resolver for derived tables: per key, the rows of the highest version win."""
    def resolve(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys and c != VERSION]
        win = F.max(F.struct(VERSION, *values)).alias("w")
        return rows.groupBy(*keys).agg(win).select(
            *keys, *[F.col(f"w.{c}").alias(c) for c in values], F.col(f"w.{VERSION}").alias(VERSION))
    return resolve


def merge_derived(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str],
                  version: int, partition_by=None) -> DataFrame:
    """Replace the rows of the given keys in a derived table with freshly computed ones."""
    tagged = rows.withColumn(VERSION, F.lit(version).cast("long"))
    return store.merge_into(spark, path, tagged, latest_per_key(keys), partition_by=partition_by)


def read_derived(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest version of a derived table without its version column, or None before the first commit."""
    current = store.read_current(spark, path)
    return None if current is None else current.drop(VERSION)


# Micro-batches between compactions of a stream's partitioned tables.
COMPACT_EVERY = 100


def maybe_compact(spark: SparkSession, path: str, partition_by, batch_id: int,
                  every: int = COMPACT_EVERY) -> None:
    """Compact a partitioned table every ``every`` batches, bounding what readers list."""
    if every > 0 and batch_id > 0 and batch_id % every == 0:
        store.compact(spark, path, partition_by)
