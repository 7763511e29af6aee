"""Hard negatives for contrastive training: near misses of another label.

Every anchor is scored against every row by integer inner product.  Both sides
are dealt into tiles, and the scores of a pair of tiles are one matrix product,
computed by Strassen's recursion on 64-bit integers.  Each pair of tiles yields
its best few rows for every anchor; what it takes to merge them is a sort of
these few.  A first pass over tiles that share a label finds the positives,
and a second one over all tiles the negatives that score in a window below them.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.session import checkpoint_dir, ship_package

#: Anchors and candidates in a tile; their scores take 16 MB.
ANCHOR_ROWS, CANDIDATE_ROWS = 512, 4_096
#: Sides up to this length are multiplied directly.
DIRECT = 32
LOWEST = np.iinfo(np.int64).min


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two 64-bit integer matrices by seven half-sized products instead of eight.

    Odd sides are padded with zeros.  Sums wrap around at 64 bits, which leaves
    every entry exact that fits in 64 bits itself.
    """
    if min(*a.shape, b.shape[1]) <= DIRECT:
        return a @ b
    rows, inner, columns = (-(-n // 2) for n in (*a.shape, b.shape[1]))
    a_ = np.pad(a, ((0, 2 * rows - a.shape[0]), (0, 2 * inner - a.shape[1])))
    b_ = np.pad(b, ((0, 2 * inner - b.shape[0]), (0, 2 * columns - b.shape[1])))
    (a11, a12), (a21, a22) = (np.split(half, 2, axis=1) for half in np.split(a_, 2))
    (b11, b12), (b21, b22) = (np.split(half, 2, axis=1) for half in np.split(b_, 2))
    both = multiply(a11 + a22, b11 + b22)
    lower = multiply(a21 + a22, b11)
    right = multiply(a11, b12 - b22)
    left = multiply(a22, b21 - b11)
    upper = multiply(a11 + a12, b22)
    product = np.empty((2 * rows, 2 * columns), dtype=np.int64)
    product[:rows, :columns] = both + left - upper + multiply(a12 - a22, b21 + b22)
    product[:rows, columns:] = right + upper
    product[rows:, :columns] = lower + left
    product[rows:, columns:] = both - lower + right + multiply(a21 - a11, b11 + b12)
    return product[: a.shape[0], : b.shape[1]]


def _tiles(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows packed into tiles of at most ``size``, each with its lowest and highest label.

    Neighbouring parts hold neighbouring labels; a label with many rows fills
    several parts.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def tile() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks().sort_by("vec_id")
            labels = table["label"].to_numpy()
            sizes = pc.list_value_length(table["v"]).to_numpy()
            vectors = np.zeros((len(sizes), int(sizes.max())), dtype=np.int64)
            vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = pc.list_flatten(table["v"]).to_numpy()
            blob = pickle.dumps((table["vec_id"].to_numpy(), labels, vectors))
            row = {"part": table["part"][0], "low": labels.min(), "high": labels.max(), name: blob}
            return pa.RecordBatch.from_pylist([row | {"part": row["part"].as_py()}], schema)

        schema = pa.schema([("part", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), (name, pa.binary())])
        for batch in batches:
            while len(batch):
                taken = batch.slice(0, size - count)
                held.append(taken)
                count, batch = count + len(taken), batch.slice(len(taken))
                if count == size:
                    yield tile()
                    held, count = [], 0
        if held:
            yield tile()

    parts = math.ceil(rows.count() / size) or 1
    dealt = rows.repartitionByRange(parts, "label", F.xxhash64("vec_id")).withColumn("part", F.spark_partition_id().cast("long"))
    # The bounds of the parts are sampled, so the tiles are kept rather than dealt again.
    return dealt.mapInArrow(pack, f"part long, low long, high long, {name} binary").checkpoint()


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each row's k highest allowed scores; ties go to the first column."""
    left = np.where(allowed, scores, LOWEST)
    rows = np.arange(len(left))
    for _ in range(min(k, left.shape[1])):
        columns = left.argmax(axis=1)
        found = left[rows, columns] > LOWEST
        yield rows[found], columns[found]
        left[rows, columns] = LOWEST


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each pair of tiles with its scores: the row, anchor ids and labels, candidate ids and labels, scores."""
    for batch in batches:
        for row in batch.to_pylist():
            a_ids, a_labels, a = pickle.loads(row["anchors"])
            c_ids, c_labels, c = pickle.loads(row["candidates"])
            width = min(a.shape[1], c.shape[1])
            yield row, a_ids, a_labels, c_ids, c_labels, multiply(a[:, :width], c[:, :width].T)


def _positives(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for row, a_ids, a_labels, c_ids, c_labels, scores in _scored(batches):
        allowed = (a_labels[:, None] == c_labels) & (a_ids[:, None] != c_ids)
        for r, c in _best(scores, allowed, k):
            columns = [np.full(len(r), row["tile"]), a_ids[r], c_ids[c], scores[r, c]]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["tile", "anchor_id", "positive_id", "positive_score"])


def _negatives(batches: Iterator[pa.RecordBatch], k: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    for row, a_ids, a_labels, _, c_labels, scores in _scored(batches):
        c_ids = pickle.loads(row["candidates"])[0]
        wanted = np.array([tuple(w.values()) for w in row["wanted"]], dtype=np.int64)
        for part in np.array_split(wanted, -(-len(wanted) // ANCHOR_ROWS)):
            at = np.searchsorted(a_ids, part[:, 0])
            own, positive = scores[at], part[:, 2:]
            allowed = (a_labels[at, None] != c_labels) & (low * positive <= 100 * own) & (100 * own <= high * positive)
            for r, c in _best(own, allowed, k):
                columns = [*part[r].T, c_ids[c], own[r, c]]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], NEGATIVE_COLUMNS)


NEGATIVE_COLUMNS = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]


def _first(rows: DataFrame, keys: list[str], score: str, candidate: str, k: int) -> DataFrame:
    """Merge the best rows of all tiles: each group's first k, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), candidate)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """The first negatives for each anchor and each of its first positives.

    ``vectors`` has ``vec_id``, ``label`` and ``v``, an array of whole numbers.
    An anchor's positives are the other rows of its label with the highest inner
    products.  Its negatives are rows of other labels whose score is between
    ``low`` and ``high`` percent of the positive's, best first.  Ties go to the
    smaller id.  An anchor without positives, or a positive without negatives,
    has no rows.  Rows with a null in any of the three columns, or in the vector,
    take no part.  Of rows that share an id, the one with the greatest label and
    vector counts.  Vectors of different lengths compare as if the shorter ended
    in zeros.  Scores must fit in 64 bits.
    """
    ship_package(vectors.sparkSession)
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("v").cast("array<long>"))
    rows = rows.where("vec_id is not null and label is not null and size(v) > 0 and forall(v, x -> x is not null)")
    rows = rows.groupBy("vec_id").agg(F.max(F.struct("label", "v")).alias("row")).select("vec_id", "row.*")
    candidates = _tiles(rows, CANDIDATE_ROWS, "candidates")
    anchors = _tiles(rows.where(is_anchor), ANCHOR_ROWS, "anchors").withColumn("tile", F.monotonically_increasing_id())

    parts = (candidates.agg(F.max("part")).first()[0] or 0) + 1
    tiles = candidates.repartition(parts, "part").alias("c")

    def met(side: DataFrame) -> DataFrame:
        """Every anchor tile beside every candidate tile."""
        dealt = side.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        return dealt.repartition(parts, "part").alias("a").join(tiles, "part")

    same_label = F.expr("a.low <= c.high and c.low <= a.high")
    near = met(anchors).where(same_label).select("tile", "anchors", "candidates")
    near = near.mapInArrow(lambda b: _positives(b, n_positives), "tile long, anchor_id long, positive_id long, positive_score long")
    positives = _first(near, ["anchor_id"], "positive_score", "positive_id", n_positives)
    wanted = positives.groupBy("tile").agg(F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("wanted"))

    pairs = met(anchors.join(wanted.checkpoint(), "tile")).select("wanted", "anchors", "candidates")
    found = pairs.mapInArrow(lambda b: _negatives(b, n_negatives, low, high), ", ".join(f"{c} long" for c in NEGATIVE_COLUMNS))
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_negatives(embeddings: DataFrame, every: int = 50) -> DataFrame:
    """Hard negatives for every 50th embedding, by quantised inner product.

    Components are scaled by 256 and rounded down, so scores are whole numbers.
    Rows whose vector is null or has null or non-finite components take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = embeddings.where(finite).select("vec_id", "label", scaled.alias("v"))
    return hard_negatives(vectors, F.col("vec_id") % every == 0)
