"""Versioned Parquet tables with merge semantics.

A table lives in one folder; every commit writes a new version into
``<table>/v=<n>`` and Spark's ``_SUCCESS`` marker makes it visible, so a
crash mid-write leaves the previous state current and a rerun simply commits
again.  Merges are expressed as a deterministic "winner per key" aggregation
over old and new rows, which makes them idempotent: merging the same rows
twice changes nothing.

Two layouts:

* whole-table versions: each commit is a complete copy (small tables);
* partitioned versions: a commit holds only the partitions it rewrote, as
  ``v=<n>/part=<value>`` folders written by one ``partitionBy`` job, and a
  partition is read from the newest commit that holds it.  A merge then
  reads and rewrites only the partitions its new rows fall in, so a
  micro-batch of recent bars costs a few months of the table, not all of it.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")
_PART = re.compile(r"^part=(.+)$")
PART = "part"
_COMPLETE = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _versions(spark: SparkSession, path: str) -> list[tuple[int, bool]]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            done = fs.exists(status.getPath().suffix("/_SUCCESS"))
            out.append((int(m.group(1)), done))
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> int | None:
    """Number of the latest committed version, or None."""
    done = [v for v, ok in _versions(spark, path) if ok]
    return done[-1] if done else None


def _parts(spark: SparkSession, version_path: str) -> list[str]:
    fs, jpath = _fs(spark, version_path)
    names = [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]
    return [m.group(1) for m in map(_PART.match, names) if m]


def _current_paths(spark: SparkSession, path: str, upto: int | None = None) -> dict[str, str] | str | None:
    """Folders holding the current rows: per partition, or one whole-table folder.

    With ``upto`` the table is read as it was after that version's commit.
    """
    committed = [v for v, ok in _versions(spark, path) if ok and (upto is None or v <= upto)]
    if not committed:
        return None
    newest = f"{path}/v={committed[-1]:09d}"
    if not _parts(spark, newest):
        return newest
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    latest: dict[str, str] = {}
    for v in reversed(committed):
        folder = f"{path}/v={v:09d}"
        for part in _parts(spark, folder):
            latest.setdefault(part, f"{folder}/{PART}={part}")
        # A compacted version holds every partition: older versions are not needed.
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{_COMPLETE}")):
            break
    return latest


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows of a table, or None before the first commit."""
    current = _current_paths(spark, path)
    if current is None:
        return None
    if isinstance(current, str):
        return spark.read.parquet(current)
    return spark.read.parquet(*[current[p] for p in sorted(current)])


def partitions(spark: SparkSession, path: str) -> list[str]:
    """Partition values of a partitioned table, in sorted order."""
    current = _current_paths(spark, path)
    return sorted(current) if isinstance(current, dict) else []


def read_partitions(spark: SparkSession, path: str, parts, upto: int | None = None) -> DataFrame | None:
    """Rows of the given partitions of a partitioned table only (as of ``upto``, if given)."""
    current = _current_paths(spark, path, upto)
    if not isinstance(current, dict):
        return None
    paths = [current[str(p)] for p in sorted(parts) if str(p) in current]
    return spark.read.parquet(*paths) if paths else None


def commit(df: DataFrame, path: str, version: int | None = None,
           partition_column: str | None = None) -> str:
    """Write ``df`` as a new version of the table and return its folder.

    Without an explicit version the next free number is used, skipping any
    folder an interrupted writer left behind.  With ``partition_column`` the
    version holds one ``part=<value>`` folder per value present.
    """
    spark = df.sparkSession
    if version is None:
        existing = _versions(spark, path)
        version = existing[-1][0] + 1 if existing else 0
    target = f"{path}/v={version:09d}"
    if partition_column is not None:
        # Rebalance by partition so each one is written by a few tasks: adaptive
        # execution splits a large partition and merges small ones, avoiding
        # one file per (task, partition).
        df = df.hint("rebalance", partition_column)
        df.write.mode("errorifexists").partitionBy(partition_column).parquet(target)
    else:
        df.write.mode("errorifexists").parquet(target)
    return target


def compact(spark: SparkSession, path: str, partition_by: Callable[[DataFrame], Column]) -> str:
    """Write every current partition of a partitioned table as one new, complete version.

    Readers stop at the newest complete version, so listing cost no longer
    grows with the number of merges since then.  Nothing is deleted; older
    versions simply stop being read.
    """
    current = read_current(spark, path)
    target = commit(current.withColumn(PART, partition_by(current)), path, partition_column=PART)
    fs, _ = _fs(spark, path)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/{_COMPLETE}")).close()
    return target


def merge_into(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    resolve: Callable[[DataFrame], DataFrame],
    version: int | None = None,
    partition_by: Callable[[DataFrame], Column] | None = None,
) -> DataFrame:
    """Merge ``updates`` into the table at ``path`` and return the current rows.

    ``resolve`` maps old-plus-new rows to one winner per key; columns only
    the stored rows carry are NULL on the new rows.  With ``partition_by``
    (a function giving each row's partition value, constant per key) only the
    partitions the updates fall in are read, merged and rewritten.  Their
    values are collected to the driver, a handful per batch.  Every write goes
    to a new version folder, so a merge never overwrites what it reads.
    """
    if partition_by is None:
        current = read_current(spark, path)
        combined = updates if current is None else current.unionByName(updates, allowMissingColumns=True)
        return spark.read.parquet(commit(resolve(combined), path, version))
    touched = sorted(str(r[0]) for r in updates.select(partition_by(updates)).distinct().collect())
    if not touched:
        return read_current(spark, path)
    current = _current_paths(spark, path)
    stored = [current[p] for p in touched if isinstance(current, dict) and p in current]
    combined = updates
    if stored:
        combined = spark.read.parquet(*stored).unionByName(updates, allowMissingColumns=True)
    merged = resolve(combined)
    commit(merged.withColumn(PART, partition_by(merged)), path, version, partition_column=PART)
    return read_current(spark, path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result table once and return it read back from storage.

    Reading the written files back cuts the lineage, so later steps reuse the
    stored rows instead of recomputing the plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
