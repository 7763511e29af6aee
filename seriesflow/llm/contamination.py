"""Find benchmark items inside training documents.

Items are grouped by size, and each group has its own MinHash sketch: the
smallest shingle hashes of an item, just enough of them that a document which
contains the required share of the item must contain at least one.  Documents
are only tested for these few values.  Items found this way are verified by
counting all their shingles in the document, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.shingles import shingle_sets
from seriesflow.session import ship_package

#: Shingles of benchmark items that one pass over the documents searches for.
#: A larger benchmark takes several passes; no task holds more than this.
BLOCK_SHINGLES = 4_000_000

FOUND = "doc_id long, item_id long, item_shingles long, shared_shingles long, containment double"


@dataclass
class SizeGroup:
    """Items whose shingle counts lie between two powers of two."""

    smallest: int
    keys: np.ndarray
    owners: np.ndarray


class ItemIndex:
    """Sketches and full shingle sets of one block of benchmark items."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], containment: float):
        self.ids, self.sets, self.containment = ids, sets, containment
        self.groups: list[SizeGroup] = []
        sizes = np.array([len(s) for s in sets])
        for power in range(int(sizes.max(initial=0)).bit_length()):
            members = np.flatnonzero((sizes >> power) == 1)
            if len(members):
                # Of n shingles at most n - ceil(c * n) may be missing.
                kept = [sets[m][: len(sets[m]) - self.needed(len(sets[m])) + 1] for m in members]
                keys = np.concatenate(kept)
                order = np.argsort(keys, kind="stable")
                owners = np.repeat(members, [len(k) for k in kept])[order]
                self.groups.append(SizeGroup(int(sizes[members].min()), keys[order], owners))
        self.leading = np.zeros(1 << 20, dtype=bool)
        for group in self.groups:
            self.leading[group.keys >> np.uint64(44)] = True

    def needed(self, size: int) -> int:
        return max(1, math.ceil(self.containment * size - 1e-9))

    def search(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item's place, its shingles, those in the document) for every item contained."""
        likely = shingles[self.leading[shingles >> np.uint64(44)]]
        if not len(likely):
            return
        for group in self.groups:
            if len(shingles) < self.needed(group.smallest):
                break
            left = np.searchsorted(group.keys, likely, "left")
            right = np.searchsorted(group.keys, likely, "right")
            hits = [group.owners[a:b] for a, b in zip(left, right, strict=True) if b > a]
            for item in np.unique(np.concatenate(hits)).tolist() if hits else ():
                own = self.sets[item]
                at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
                shared = int((shingles[at] == own).sum())
                if shared >= self.needed(len(own)):
                    yield item, len(own), shared


def _as_bytes(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def item_shingles(benchmark: DataFrame, words: int) -> DataFrame:
    """item_id and shingles (packed 64-bit hashes) of every item that has words."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(_as_bytes(batch["text"]), words)]
            yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(sets, pa.binary())], ["item_id", "shingles"])

    ids = benchmark.select(F.col("item_id").cast("long"), "text")
    return ids.mapInArrow(pack, "item_id long, shingles binary").where("length(shingles) > 0")


def item_indexes(benchmark: DataFrame, containment: float, words: int) -> Iterator[ItemIndex]:
    """One index per block of items; blocks are bounded by their number of shingles."""
    items = item_shingles(benchmark, words)
    total = items.agg(F.sum(F.length("shingles") / 8)).first()[0] or 0
    n_blocks = math.ceil(total / BLOCK_SHINGLES)
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("shingles"), F.lit(n_blocks)) == block).collect()
        sets = [np.frombuffer(r.shingles, dtype=np.uint64) for r in rows]
        yield ItemIndex([r.item_id for r in rows], sets, containment)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, containment: float = 0.75, words: int = 5
) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    An item counts as contained when at least ``containment`` of its distinct
    shingles occur in the document.  Texts that are null, empty or blank
    contain nothing and are contained in nothing; an item shorter than a
    shingle is found where the whole document is that same word sequence.
    Repeated rows on either side each give their own pairs; other columns are
    ignored.  The documents are read once per block of items and not shuffled.
    """
    spark = docs.sparkSession
    ship_package(spark)
    source = docs.select(F.col("doc_id").cast("long"), "text")
    found = spark.createDataFrame([], FOUND)
    for index in item_indexes(benchmark, containment, words):
        shared_index = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], held=shared_index) -> Iterator[pa.RecordBatch]:
            index = held.value
            for batch in batches:
                rows = [
                    (doc, index.ids[item], size, shared, shared / size)
                    for doc, own in zip(
                        batch["doc_id"].to_pylist(), shingle_sets(_as_bytes(batch["text"]), words), strict=True
                    )
                    for item, size, shared in index.search(own)
                ]
                columns = list(zip(*rows, strict=True)) or [()] * 5
                kinds = [pa.int64()] * 4 + [pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["doc_id", "item_id", "item_shingles", "shared_shingles", "containment"],
                )

        found = found.unionByName(source.mapInArrow(search, FOUND))
    return found


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, containment: float = 0.75, words: int = 5
) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    Same rule as ``find_contamination``.  Rows are judged by their own text, so
    repeated or null ids do not matter, and no join is needed.
    """
    spark = docs.sparkSession
    ship_package(spark)
    schema = docs.schema
    for index in item_indexes(benchmark, containment, words):
        shared_index = spark.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], held=shared_index) -> Iterator[pa.RecordBatch]:
            index = held.value
            for batch in batches:
                texts = _as_bytes(batch.column(batch.schema.get_field_index("text")))
                keep = [next(index.search(own), None) is None for own in shingle_sets(texts, words)]
                yield batch.filter(pa.array(keep, pa.bool_()))

        docs = docs.mapInArrow(clean, schema)
    return docs


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in the documents, with the share of it that is there."""
    return find_contamination(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
