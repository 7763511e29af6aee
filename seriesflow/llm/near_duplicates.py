"""Exact set-similarity join of documents on word shingles, and its groups.

Two documents link when the Jaccard similarity of their shingle sets is at
least ``THRESHOLD``.  Linked sets share a shingle among the first quarter of
both in any common order, so an index of only these finds every link.  The
order puts shingles that many documents share last, where they rarely matter.
Most sets still share a few with others, more of them the larger the corpus is.  So
the index goes a little further at first: linked sets share many of these entries,
and sets with fewer leave the index before any texts are compared.

Sets that are alike have nearly the same answers, so these are not computed
twice.  Every set is first compared with one set that its index lists suggest,
and takes over the group of that set if they link.  If they are at least a third alike,
they are versions of one text, and so are the versions of either.  Versions may
gather round several sets at first, so these families are compared with each other
until no two that share a list are found alike.  All versions of a text are then
compared in blocks, so a text with thousands of them makes no rows of pairs.  Only
lists that still hold several texts are joined, and entries too far apart in
position or size are skipped there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.llm.shingles import mix, shingle_sets
from seriesflow.session import checkpoint_dir, ship_package

#: Similarity as a fraction, to compare whole numbers.
OVER, UNDER = 75, 100

#: Shingles in one block of versions of a text; a task holds two blocks.
BLOCK = 200_000

#: Counters that shingles share to estimate how common they are; a fixed size,
#: whatever the corpus.
COUNTERS_LOG2 = 22

#: One in so many shingles of a set is indexed beyond the first quarter.
FURTHER = 8

LIST_ENTRY = "key long, set_id long, size int, place int"


def set_ids(sets: list[np.ndarray]) -> list[int | None]:
    """One id per distinct set; null for empty ones."""
    return [int((mix(s).sum(dtype=np.uint64) ^ np.uint64(len(s))).view(np.int64)) if len(s) else None for s in sets]


def _sets(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    return list(shingle_sets(batch["text"].cast(pa.binary()).to_pylist(), words))


def document_sets(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, set_id and number of shingles of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(batch, words)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(set_ids(sets), pa.int64()), pa.array([len(s) for s in sets], pa.int64())],
                ["doc_id", "set_id", "n_shingles"],
            )

    return docs.mapInArrow(run, "doc_id long, set_id long, n_shingles long")


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS_LOG2)).astype(np.int64)


def shingle_counts(docs: DataFrame, words: int) -> np.ndarray:
    """How many documents' shingles fall on each counter, over the whole corpus.

    Counts from 65,535 on rank alike.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTERS_LOG2, dtype=np.int32)
        for batch in batches:
            for own in _sets(batch, words):
                counts[_slots(own)] += 1
        for part, values in enumerate(np.split(counts, 64)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([zstandard.compress(values.tobytes())])], ["part", "counts"]
            )

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros((1 << COUNTERS_LOG2) // 64, dtype=np.int64)
        for counts in table["counts"].to_pylist():
            total += np.frombuffer(zstandard.decompress(counts), dtype=np.int32)
        return pa.table({"part": table["part"][:1], "counts": [np.minimum(total, 65_535).astype(np.uint16).tobytes()]})

    rows = docs.select("text").mapInArrow(run, "part long, counts binary")
    parts = {r.part: r["counts"] for r in rows.groupBy("part").applyInArrow(add, "part long, counts binary").collect()}
    return np.frombuffer(b"".join(bytes(parts[i]) for i in sorted(parts)), dtype=np.uint16)


def _packed(keys: np.ndarray, *others: np.ndarray) -> bytes:
    """Columns sorted by key, compressed; keys as steps, byte by byte."""
    steps = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(b"".join(np.ascontiguousarray(c).tobytes() for c in (steps, *others)))


def _unpacked(blob: bytes) -> list[np.ndarray]:
    data = zstandard.decompress(blob)
    n = len(data) // 24
    steps = np.frombuffer(data, np.uint8, 8 * n).reshape(8, n).T
    keys = np.cumsum(np.ascontiguousarray(steps).view(np.uint64).ravel(), dtype=np.uint64)
    return [keys, np.frombuffer(data, np.int64, n, 8 * n), *np.frombuffer(data, np.int32, 2 * n, 16 * n).reshape(2, n)]


def _join_lists(table: pa.Table) -> pa.Table:
    """Index lists of one part that hold two sets or more."""
    keys, ids, sizes, places = (np.concatenate(c) for c in zip(*map(_unpacked, table["entries"].to_pylist()), strict=True))
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    fresh = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))
    keys, ids, order = keys[fresh], ids[fresh], order[fresh]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    lengths = np.diff(np.append(heads, len(keys)))
    shared = np.repeat(lengths > 1, lengths)
    return pa.table({
        "key": keys[shared].view(np.int64),
        "set_id": ids[shared],
        "size": sizes[order][shared],
        "place": places[order][shared],
    })


def _of_likely_sets(shared: DataFrame) -> DataFrame:
    """Entries among the first quarter of sets that may link, with the hubs of their lists.

    Of two linked sets, each has at least ``overlap`` shingles in common with the other,
    which is also the least size of the other.  Every entry beyond the first quarter of
    both is one more that they must share.
    """
    overlap = f"(({OVER}L * size + {UNDER - 1}) div {UNDER})"
    met = shared.groupBy("set_id", "size").agg(F.count("*").alias("met"))
    likely = shared.join(met.where(f"met > {overlap} div {FURTHER}").select("set_id"), "set_id", "left_semi")
    first = likely.where(f"place <= size - {overlap}")
    hubs = first.groupBy("key").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("most")).where("hub < most")
    return first.join(hubs.select("key", "hub"), "key")


def index_lists(docs: DataFrame, words: int) -> DataFrame:
    """Entries of all index lists with two sets or more: key, set, hub, size and place in the set.

    The hub of a list is its least set.  Sets that share too little to link with any other are left out.
    """
    spark = docs.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = spark.sparkContext.broadcast(shingle_counts(docs, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, held, known, size = counts.value, [], set(), 0

        def deal() -> Iterator[pa.RecordBatch]:
            if held:
                keys, ids, sizes, places = (np.concatenate(c) for c in zip(*held, strict=True))
                order = np.argsort(keys)
                keys, ids, sizes, places = (c[order] for c in (keys, ids, sizes, places))
                part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64)).tolist()
                blobs = [
                    (p, _packed(keys[a:b], ids[a:b], sizes[a:b], places[a:b]))
                    for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p for p, _ in blobs], pa.int32()), pa.array([b for _, b in blobs], pa.binary())],
                    ["part", "entries"],
                )
            held.clear()

        for batch in batches:
            sets = _sets(batch, words)
            for own, set_id in zip(sets, set_ids(sets), strict=True):
                if set_id is None or set_id in known:
                    continue
                known.add(set_id)
                n = len(own)
                first = n - -(-OVER * n // UNDER) + 1 + n // FURTHER
                # Sets are sorted by hash already, so a stable sort by count gives one order for all.
                chosen = np.argsort(common[_slots(own)], kind="stable")[:first]
                held.append((own[chosen], np.full(first, set_id), np.full(first, n, np.int32), np.arange(first, dtype=np.int32)))
                size += first
                if size >= 1_500_000:
                    yield from deal()
                    known.clear()
                    size = 0
        yield from deal()

    entries = docs.select("text").mapInArrow(run, "part int, entries binary")
    return _of_likely_sets(entries.groupBy("part").applyInArrow(_join_lists, LIST_ENTRY).checkpoint())


def set_texts(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """set_id and compressed text of one document for each wanted set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            found = {i: t for i, t in zip(set_ids(list(shingle_sets(texts, words))), texts, strict=True) if i is not None}
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.int64()), pa.array(map(packer.compress, found.values()), pa.binary())],
                ["set_id", "packed"],
            )

    packed = docs.select("text").mapInArrow(run, "set_id long, packed binary")
    return packed.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("packed").alias("packed"))


def compared(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Pairs (a, b) of set ids with the size of a, and the sizes of overlap and union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for side in ("packed_a", "packed_b"):
                packed = batch[side].to_pylist()
                distinct = list(dict.fromkeys(packed))
                sets = dict(zip(distinct, shingle_sets([zstandard.decompress(p) for p in distinct], words), strict=True))
                sides.append([sets[p] for p in packed])
            sizes, shared, total = [], [], []
            for x, y in zip(*sides, strict=True):
                both = np.sort(np.concatenate([x, y]), kind="stable")
                sizes.append(len(x))
                shared.append(int((both[1:] == both[:-1]).sum()))
                total.append(len(both) - shared[-1])
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], *(pa.array(c, pa.int64()) for c in (sizes, shared, total))],
                ["a", "b", "size", "shared", "total"],
            )

    side = lambda name: texts.select(F.col("set_id").alias(name), F.col("packed").alias(f"packed_{name}"))
    joined = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    return joined.select("a", "b", "packed_a", "packed_b").mapInArrow(
        run, "a long, b long, size long, shared long, total long"
    )


LINKED = f"{UNDER} * shared >= {OVER} * total"

#: Sets this similar are versions of one text.
ALIKE = "3 * shared >= total"


def version_links(versions: DataFrame, texts: DataFrame, words: int, alike: int = OVER) -> DataFrame:
    """Links (a, b) that connect all versions of a text that are connected.

    ``versions`` has set_id, size, the text it belongs to, and a label that sets
    share if they are known to be connected.  Versions are dealt into blocks of
    bounded size, and each task compares two blocks or one with itself.  Sets link
    from a similarity of ``alike`` percent.
    """

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("own")
        ids, labels, own, text = (table[c].to_numpy().copy() for c in ("set_id", "label", "own", "family"))
        sets = list(shingle_sets([zstandard.decompress(p) for p in table["packed"].to_pylist()], words))
        sizes = np.array([len(s) for s in sets])
        ends = np.cumsum(sizes)
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        held = np.zeros(len(codes), dtype=np.uint8)
        second = int(np.searchsorted(own, own[-1]))
        found = []
        for x in np.flatnonzero(labels != text):
            # With two blocks, compare with the other one only.
            a, b = (0, len(ids)) if second == 0 else (second, len(ids)) if x < second else (0, second)
            if (labels[a:b] == labels[x]).all():
                continue
            begin = ends[a] - sizes[a]
            mine = codes[ends[x] - sizes[x] : ends[x]]
            held[mine] = 1
            shared = np.add.reduceat(held[codes[begin : ends[b - 1]]], ends[a:b] - sizes[a:b] - begin, dtype=np.int64)
            held[mine] = 0
            near = a + np.flatnonzero(UNDER * shared >= alike * (sizes[x] + sizes[a:b] - shared))
            for y in near:
                if labels[y] != labels[x]:
                    found.append((ids[x], ids[y]))
                    labels[labels == labels[y]] = labels[x]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    blocks = versions.groupBy("family").agg(
        F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"),
        F.min("label").alias("least"),
        F.max("label").alias("most"),
    )
    dealt = versions.join(blocks.where("least < most"), "family").withColumn("own", F.expr("pmod(xxhash64(set_id), blocks)"))
    met = dealt.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1L)")))
    met = met.select("family", "set_id", "label", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return met.join(texts, "set_id").groupBy("family", "low", "high").applyInArrow(link, "a long, b long")


def components(links: DataFrame, *graph: str) -> DataFrame:
    """(set_id, component) for every linked set; the component is its least member.

    Links (a, b) with different values of the ``graph`` columns belong to graphs of
    their own, which are solved together.

    Every round, each set hands the least set it knows first to its greater
    neighbours and then to its lesser ones, until every set is linked with its
    component alone.  The rounds grow with the logarithm of a chain, and a star
    takes one.  No round has more links than the one before, and none needs a join.
    """
    edges = links.where("a != b").select(*graph, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
        known = F.least("a", F.min("b").over(Window.partitionBy(*graph, "a")))
        handed_up = (
            edges.select(*graph, ends.alias("end"))
            .select(*graph, "end.a", "end.b")
            .withColumn("least", known)
            .where("b > a")
            .select(*graph, F.col("b").alias("a"), F.col("least").alias("b"), F.expr("least != a").alias("moved"))
        )
        edges = (
            handed_up.withColumn("least", F.min("b").over(Window.partitionBy(*graph, "a")))
            .select(*graph, F.expr("if(b = least, a, b)").alias("a"), F.col("least").alias("b"), F.expr("moved or b != least").alias("moved"))
            .groupBy(*graph, "a", "b")
            .agg(F.bool_or("moved").alias("moved"))
            .checkpoint()
        )
        if edges.where("moved").isEmpty():
            break
    member = F.explode(F.array("a", "b")).alias("set_id")
    return edges.select(*graph, member, F.col("b").alias("component")).distinct()


def alike_versions(seen: DataFrame, linked: str) -> DataFrame:
    """set_id, family and label of all sets in ``seen``, which holds pairs of versions of a text.

    A family is connected by any pairs, and a label by those that link.  The least
    set of a family has its own id as label, and so do all sets known to be
    connected with it.
    """
    graphs = F.explode(F.expr(f"if({linked}, array('family', 'label'), array('family'))")).alias("graph")
    found = components(seen.select(graphs, "a", "b"), "graph")
    named = [F.min(F.when(F.col("graph") == name, F.col("component"))).alias(name) for name in ("family", "label")]
    return found.groupBy("set_id").agg(*named).withColumn("label", F.coalesce("label", "set_id"))


def _mixed_lists(lists: DataFrame, families: DataFrame) -> DataFrame:
    """Entries of the lists that hold several families, with their family and the list's first family and set."""
    placed = lists.join(families.select("set_id", "family"), "set_id", "left").withColumn("family", F.coalesce("family", "set_id"))
    spread = placed.groupBy("key").agg(F.min(F.struct("family", "set_id")).alias("first"), F.max("family").alias("most"))
    return placed.join(spread.where("first.family < most").select("key", "first"), "key")


def _between_families(lists: DataFrame, families: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that may show two families to be versions of one text.

    Every set proposes the first set that it shares most lists with, and a
    family compares one of its sets with each proposed one.  So there are never
    more pairs than sets, however long the lists are.
    """
    votes = _mixed_lists(lists, families).where("family != first.family").groupBy("family", "set_id", "first.set_id").count()
    votes = votes.toDF("family", "a", "b", "count")
    likely = votes.groupBy("family", "a").agg(F.max(F.struct("count", "b")).alias("best"))
    return likely.groupBy("family", "best.b").agg(F.max_by("a", F.struct("best.count", "a")).alias("a")).select("a", "b")


def text_families(lists: DataFrame, texts: DataFrame, words: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compared pairs of versions, the families that they form, and the entries of lists that held several."""
    votes = lists.where("set_id != hub").groupBy("set_id", "hub").count()
    likely = votes.groupBy(F.col("set_id").alias("a")).agg(F.max_by("hub", F.struct("count", "hub")).alias("b"))
    seen = compared(likely, texts, words).where(ALIKE).checkpoint()
    families = alike_versions(seen, LINKED)
    rest = _mixed_lists(lists.drop("hub"), families).drop("family", "first").checkpoint()
    while not (more := compared(_between_families(rest, families), texts, words).where(ALIKE).checkpoint()).isEmpty():
        seen = seen.union(more)
        families = alike_versions(seen, LINKED)
    return seen, families, rest


def _can_link(a: str, b: str) -> Column:
    """Bounds on the overlap of two sets that share one entry, from their sizes and its places."""
    size_a, size_b, place_a, place_b = (F.col(f"{t}.{c}") for c in ("size", "place") for t in (a, b))
    most = F.least(place_a, place_b) + F.least(size_a - place_a, size_b - place_b)
    return most * (OVER + UNDER) >= (size_a + size_b) * OVER


def link_groups(docs: DataFrame, words: int = 5) -> DataFrame:
    """(set_id, component) of all sets that link with another, by exact similarity join."""
    lists = index_lists(docs, words).checkpoint()
    texts = set_texts(docs, lists.select("set_id").distinct(), words).checkpoint()

    seen, families, rest = text_families(lists, texts, words)
    linked = seen.where(LINKED).select("a", "b")
    versions = families.join(lists.select("set_id", "size").distinct(), "set_id").checkpoint()
    first = linked.union(version_links(versions, texts, words)).checkpoint()
    groups = components(first)

    # Two sets of one family have been compared, or both are connected with its least set.
    rest = _mixed_lists(rest, versions).drop("first").join(groups, "set_id", "left")
    rest = rest.withColumn("component", F.coalesce("component", "set_id")).checkpoint()
    # With c entries in common, the overlap is at most c and what lies behind both beginnings.
    behind = lambda size: F.ceil(size * OVER / UNDER) - 1
    pairs = (
        rest.alias("x")
        .join(rest.alias("y"), F.expr("x.key = y.key and x.set_id < y.set_id and x.component != y.component and x.family != y.family"))
        .where(_can_link("x", "y"))
        .groupBy(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
        .agg(F.count("*").alias("common"), F.first("x.size").alias("size_a"), F.first("y.size").alias("size_b"))
        .where(
            (F.col("common") + F.greatest(behind(F.col("size_a")), behind(F.col("size_b")))) * (OVER + UNDER)
            >= (F.col("size_a") + F.col("size_b")) * OVER
        )
    )
    second = compared(pairs, texts, words).where(LINKED).select("a", "b").checkpoint()
    return groups if second.isEmpty() else components(first.union(second))


def near_duplicate_groups(docs: DataFrame, words: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    ``component_id`` is the smallest id that is reachable by links, the row's
    own included.  Texts that are null, empty or blank link with nothing, and
    neither do rows without an id, which have no component.  Rows that share an
    id share its links.  Equal texts always link.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = document_sets(docs, words).checkpoint()
    members = sets.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    groups = members.join(link_groups(docs.where("doc_id is not null"), words), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")
    )
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(least, "component").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """One document of each group, the one with the smallest id, with all columns.

    Rows without an id stay.  Of rows with equal id and text, one stays.
    """
    groups = near_duplicate_groups(docs, words)
    dropped = groups.where("component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).union(kept.where("doc_id is null"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole corpus."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
