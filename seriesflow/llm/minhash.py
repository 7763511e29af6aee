"""Near duplicates by MinHash with tensored banding, every link confirmed on the full sets.

Similar documents meet in hash tables.  The key of a table combines a few
minimum hashes, so that only similar sets share it, and many tables make sure
that no similar pair is missed.  Here the keys come from two small collections:
each table joins one entry of the first with one of the second.  24 entries
give 144 tables, for 72 minimum hashes instead of 864.

Two sets with a Jaccard similarity of 0.85 miss each other in all tables with a
probability of 1 in 45,000; with 0.9, of 1 in 3 million.

Candidates are compared exactly.  Of all sets that it shares a bucket with, each set
is first compared with one: the one that meets most others, which is the original
if others were copied from it.  Sets at least a third alike are versions of one
text, and all versions of a text are compared in blocks, without a row for every
pair.  What is left are the few pairs of different texts that share a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.near_duplicates import alike_versions, compared, components, set_ids, set_texts, version_links
from seriesflow.llm.shingles import mix, shingle_sets
from seriesflow.session import checkpoint_dir, ship_package

WORDS = 3
#: Least similarity of linked documents, in percent.
ALIKE = 85

#: Entries in each of the two collections, and minimum hashes in an entry.
ENTRIES, HASHES = 12, 3
#: Shingles hashed at once.
PIECE = 1 << 14

_orders = np.random.default_rng(97).integers(1, 1 << 63, (2 * ENTRIES * HASHES, 1), dtype=np.uint64) | np.uint64(1)


def collections(shingles: np.ndarray) -> np.ndarray:
    """The entries of both collections, one after the other, for a set of shingle hashes."""
    least = np.full(len(_orders), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), PIECE):
        np.minimum(least, (shingles[at : at + PIECE] * _orders).min(axis=1), out=least)
    steps = np.arange(1, HASHES + 1, dtype=np.uint64)
    return mix((mix(least.reshape(-1, HASHES)) * (2 * steps + np.uint64(1))).sum(axis=1, dtype=np.uint64)).view(np.int64)


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, set_id, number of shingles and the entries of both collections, for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"].cast(pa.binary()).to_pylist(), WORDS))
            entries = [collections(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(set_ids(sets), pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array([e if e is None else e[half] for e in entries], pa.list_(pa.int64()))
                      for half in (slice(ENTRIES), slice(ENTRIES, None))),
                ],
                ["doc_id", "set_id", "n_shingles", "first", "second"],
            )

    return docs.mapInArrow(run, "doc_id long, set_id long, n_shingles long, first array<long>, second array<long>")


def _met(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Entries that several sets have in common, with their number."""
    return entries.join(entries.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1"), keys)


def buckets(sets: DataFrame) -> DataFrame:
    """bucket, set_id and size of all buckets that hold several sets, with their number.

    ``sets`` has both collections of every set.  A key can only be shared where
    its first half is, so most sets never make theirs.
    """
    halves = _met(sets.select("set_id", "size", "second", F.posexplode("first").alias("i", "a")), ["i", "a"]).drop("n")
    tables = halves.select("set_id", "size", "i", "a", F.posexplode("second").alias("j", "b"))
    return _met(tables.select("set_id", "size", F.xxhash64("i", "a", "j", "b").alias("bucket")), ["bucket"])


def linked_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(set_id, component) of all sets that link with another."""
    held = buckets(sets).checkpoint()
    texts = set_texts(docs, held.select("set_id").distinct(), WORDS).checkpoint()
    linked = f"100 * shared >= {ALIKE} * total"

    met = held.groupBy("set_id").agg(F.sum("n").alias("met"))
    hubs = held.join(met, "set_id").groupBy("bucket").agg(F.max(F.struct("met", "set_id")).alias("hub"))
    suggested = held.join(hubs, "bucket").where("set_id != hub.set_id").groupBy(F.col("set_id").alias("a")).agg(F.max("hub").alias("hub"))
    likely = suggested.select("a", F.col("hub.set_id").alias("b"))
    seen = compared(likely, texts, WORDS).where("3 * shared >= total").checkpoint()
    direct = seen.where(linked).select("a", "b")

    versions = alike_versions(seen, linked).join(held.select("set_id", "size").distinct(), "set_id").checkpoint()
    within = direct.union(version_links(versions, texts, WORDS, ALIKE))

    placed = held.drop("n").join(versions.select("set_id", "family"), "set_id", "left").withColumn("family", F.coalesce("family", "set_id"))
    spread = placed.groupBy("bucket").agg(F.min("family").alias("least"), F.max("family").alias("most")).where("least < most")
    mixed = placed.join(spread.select("bucket"), "bucket", "left_semi").checkpoint()
    apart = F.expr(
        "x.bucket = y.bucket and x.set_id < y.set_id and x.family != y.family "
        f"and 100 * least(x.size, y.size) >= {ALIKE} * greatest(x.size, y.size)"
    )
    pairs = mixed.alias("x").join(mixed.alias("y"), apart).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
    return components(within.union(compared(pairs.distinct(), texts, WORDS).where(linked).select("a", "b")))


def near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and whether the row is kept, for every row.

    Documents link if their sets of three-word shingles have a Jaccard similarity
    of 0.85 or more.  ``component_id`` is the smallest id that links reach, the
    row's own included, and that document is kept.  Texts that are null, empty or
    blank link with nothing.  Rows without an id link with nothing either, have
    no component and are kept.  Rows that share an id share its links.  Other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = signatures(docs).checkpoint()
    sets = rows.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("least"), *(F.first(c).alias(c) for c in ("first", "second")), F.first("n_shingles").alias("size")
    )
    groups = sets.select("set_id", "least").join(linked_sets(docs.where("doc_id is not null"), sets), "set_id", "left")
    groups = groups.withColumn("component", F.coalesce("component", "set_id"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = rows.join(groups.join(least, "component").select("set_id", "component_id"), "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return named.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents of the corpus, and which of them to keep."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
