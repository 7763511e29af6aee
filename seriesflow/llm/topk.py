"""Exact top-k search by inner product over sharded ball trees.

Vectors are dealt evenly into shards of bounded size, each with its own ball
tree.  A query visits a tree's nodes in order of the highest inner product
their balls allow and stops when no node can reach its current kth score.  A
first round searches one shard per query; the kth score found there is shared
with the searches of all other shards, which start from it.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.session import checkpoint_dir, ship_package, spread_groups

SHARD_ROWS = 16_384
QUERY_ROWS = 1_024
LEAF_ROWS = 128

HITS = "query_id long, vec_id long, score long"


@dataclass
class BallTree:
    """Vectors in leaf order; node i covers rows ``spans[i]`` and has children 2i + 1, 2i + 2."""

    ids: np.ndarray
    vectors: np.ndarray
    centers: np.ndarray
    radii: np.ndarray
    spans: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> BallTree:
        depth = max(0, math.ceil(math.log2(max(1, len(ids)) / LEAF_ROWS)))
        order = np.arange(len(ids))
        spans = np.zeros(((2 << depth) - 1, 2), dtype=np.int64)
        spans[0] = 0, len(ids)
        centers = np.zeros((len(spans), vectors.shape[1]))
        radii = np.zeros(len(spans))
        for node, (a, b) in enumerate(spans):
            own = vectors[order[a:b]]
            if len(own):
                centers[node] = own.mean(axis=0)
                radii[node] = np.sqrt(((own - centers[node]) ** 2).sum(axis=1).max())
            if 2 * node + 2 < len(spans):
                middle = (a + b) // 2
                if len(own):
                    widest = own[:, own.var(axis=0).argmax()]
                    order[a:b] = order[a:b][np.argsort(widest, kind="stable")]
                spans[2 * node + 1], spans[2 * node + 2] = (a, middle), (middle, b)
        return cls(ids[order], vectors[order], centers, radii, spans)

    def search(self, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """(query id, vector id, score) of each query's best k here that reach its floor."""
        width = self.vectors.shape[1]
        queries = np.pad(queries[:, :width], ((0, 0), (0, max(0, width - queries.shape[1]))))
        # The slack covers rounding in the bounds; scores themselves are exact.
        slack = np.linalg.norm(queries, axis=1)[:, None] * self.radii
        bounds = (queries @ self.centers.T + slack) * (1 + 1e-12) + 1e-6 * (1 + slack)
        inner = (len(self.spans) - 1) // 2
        for query, vector, bound, floor in zip(ids.tolist(), queries, bounds, floors.tolist(), strict=True):
            best: list[tuple[int, int]] = []
            open_nodes = [(-bound[0], 0)]
            while open_nodes and -open_nodes[0][0] >= floor:
                node = heapq.heappop(open_nodes)[1]
                if node < inner:
                    for child in (2 * node + 1, 2 * node + 2):
                        if bound[child] >= floor:
                            heapq.heappush(open_nodes, (-bound[child], child))
                    continue
                a, b = self.spans[node]
                scores = self.vectors[a:b] @ vector
                for at in np.flatnonzero(scores >= floor).tolist():
                    if self.ids[a + at] != query:
                        entry = (int(scores[at]), -int(self.ids[a + at]))
                        if len(best) < k:
                            heapq.heappush(best, entry)
                        elif entry > best[0]:
                            heapq.heapreplace(best, entry)
                if len(best) == k:
                    floor = max(floor, best[0][0])
            for score, vec in best:
                yield query, -vec, score


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column, padded with zeros to the longest."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def _packed(rows: DataFrame, shards: int, blob, name: str) -> DataFrame:
    """One row per group of ``rows`` with what ``blob`` makes of its ids and vectors."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table["vec_id"].to_numpy()
        vectors = _matrix(table["v"].chunk(0))
        return pa.table({"part": table["part"][:1], name: pa.array([blob(ids, vectors)], pa.binary())})

    # Row numbers would need a sort; a hash of the id deals rows out evenly as well.
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(shards)).cast("int"))
    return dealt.groupBy("part").applyInArrow(pack, f"part int, {name} binary")


def _search(trees: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Best k per query and shard; ``blocks`` has query blocks, their floors and the shard to search.

    A tree comes right before its query blocks, so it is sent and loaded once.
    """
    rows = blocks.select("part", "queries", "floors").unionByName(trees, allowMissingColumns=True)
    rows = spread_groups(rows, ["part"]).sortWithinPartitions("part", F.col("tree").isNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            for packed, block, floors in zip(*(batch[c] for c in ("tree", "queries", "floors")), strict=True):
                if packed.is_valid:
                    tree = pickle.loads(packed.as_py())
                    continue
                ids, queries = pickle.loads(block.as_py())
                known = dict(floors.as_py() or [])
                least = np.array([known.get(q, -math.inf) for q in ids.tolist()])
                hits = list(tree.search(ids, queries, least, k))
                columns = zip(*hits, strict=True) if hits else [()] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"]
                )

    return rows.select("tree", "queries", "floors").mapInArrow(run, HITS)


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the highest inner product for each query, ties to the smaller id.

    Both inputs have ``vec_id`` and ``v``, an array of integers as doubles.  A
    query does not match its own id.  Rows without an id, without a vector or
    with null or non-finite components take no part; vectors of different
    lengths compare as if the shorter ended in zeros.  Where a vector id is
    repeated, each row is a candidate; of repeated query ids, the best k over
    all their rows are kept.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    usable = F.col("vec_id").isNotNull() & F.col("v").isNotNull() & F.forall(
        "v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    vectors = vectors.select(F.col("vec_id").cast("long"), "v").where(usable)
    queries = queries.select(F.col("vec_id").cast("long"), "v").where(usable)
    n_shards = math.ceil(vectors.count() / SHARD_ROWS) or 1
    n_blocks = math.ceil(queries.count() / QUERY_ROWS) or 1

    trees = _packed(vectors, n_shards, lambda i, v: pickle.dumps(BallTree.build(i, v)), "tree").checkpoint()
    blocks = _packed(queries, n_blocks, lambda i, v: pickle.dumps((i, v)), "queries").checkpoint()
    blocks = blocks.withColumnRenamed("part", "block")
    home = F.pmod("block", F.lit(n_shards))

    first = blocks.withColumn("part", home).withColumn("floors", F.lit(None).cast("array<struct<q:long,s:long>>"))
    near = _best(_search(trees, first, k), k).checkpoint()
    floors = (
        near.where(F.col("rank") == k)
        .groupBy(F.pmod(F.xxhash64("query_id", F.lit(7)), F.lit(n_blocks)).cast("int").alias("block"))
        .agg(F.collect_list(F.struct(F.col("query_id").alias("q"), F.col("score").alias("s"))).alias("floors"))
    )
    others = (
        blocks.join(floors, "block", "left")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
        .where(F.col("part") != home)
    )
    far = _search(trees, others, k)
    return _best(near.drop("rank").unionByName(far), k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """Most similar embeddings for every 50th vector id, by quantised inner product.

    Components are scaled by 256 and rounded down, so scores are whole numbers
    and the ranking is the same on every machine.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("v"),
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))).alias("finite"),
    ).where("finite")
    return top_k(rows, rows.where(F.col("vec_id") % every == 0), k)
