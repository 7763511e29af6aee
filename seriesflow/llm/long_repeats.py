"""Remove long byte strings that occur more than once in a corpus.

A string of ``LENGTH`` bytes is found by one of its suffixes: the one whose
first bytes have the smallest fingerprint.  Equal strings choose the same
suffix, so a suffix array of only these, about one in fifty, finds every match.

Each task builds such arrays for its documents.  They are dealt out by
fingerprint, and every part keeps a logarithmic family of sorted levels: an
arriving array is scanned against the levels for matches, and levels of equal
size merge.  Where only a part of a suffix's surroundings matches, its single
strings are compared in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.shingles import mix, powers
from seriesflow.session import checkpoint_dir, ship_package

LENGTH = 200
GRAM = 100

#: Suffixes that a task sorts into one array.
ARRAY_ENTRIES = 400_000

#: Bytes of one document that are searched at once.
PIECE = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(77).integers(1, 1 << 63, 256, dtype=np.uint64)

#: key: fingerprint of the suffix; span: of all strings that chose it; row: its
#: document; many: whether the task has several such spans.
ENTRY = np.dtype([("key", "u8"), ("span", "u8"), ("row", "i8"), ("many", "?")])

MARKS = "row long, span long, open boolean"


class Strings:
    """All strings of ``LENGTH`` bytes in a piece of text, grouped by the suffix they choose."""

    def __init__(self, data: np.ndarray):
        self.total = np.append(np.uint64(0), np.cumsum(_BYTE[data] * powers(_BASE, len(data))))
        grams = self.hashes(np.arange(len(data) - GRAM + 1), GRAM)
        reach, width = 1, LENGTH - GRAM + 1
        least = grams
        while 2 * reach <= width:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if width > reach:
            least = np.minimum(least[: reach - width], least[width - reach :])
        same = least[1:] == least[:-1]
        self.first = np.flatnonzero(np.append(True, ~same))
        self.end = np.append(self.first[1:], len(least))
        self.keys = least[self.first]
        sizes = (self.end - self.first).astype(np.uint64)
        spans = self.total[self.end - 1 + LENGTH] - self.total[self.first]
        self.spans = mix(spans * powers(_INVERSE, len(data))[self.first] + sizes)
        # Two equal strings of one group overlap; their suffix then returns right after it has left.
        returns = np.append(same & (grams[: len(same)] == least[:-1]), False)
        self.periodic = np.logical_or.reduceat(returns, self.first)

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Fingerprints of the strings of a length at some starts."""
        sums = self.total[starts + length] - self.total[starts]
        return mix(sums * powers(_INVERSE, len(self.total))[starts])

    def starts(self, groups: np.ndarray) -> np.ndarray:
        """Starts of all strings in the chosen groups."""
        sizes = (self.end - self.first)[groups]
        shift = np.repeat(self.first[groups] - np.cumsum(sizes) + sizes, sizes)
        return np.arange(int(sizes.sum())) + shift


def pieces(text: bytes) -> Iterator[tuple[int, Strings]]:
    """A text's strings with their offset, in pieces that overlap so that none is missed."""
    for at in range(0, max(0, len(text) - LENGTH + 1), PIECE):
        yield at, Strings(np.frombuffer(text[at : at + PIECE + LENGTH - 1], dtype=np.uint8))


def _entries(keys: np.ndarray, spans: np.ndarray, row: int) -> np.ndarray:
    entries = np.zeros(len(keys), dtype=ENTRY)
    entries["key"], entries["span"], entries["row"] = keys, spans, row
    return entries


def suffixes(text: bytes | None, row: int, _marks: None = None) -> Iterator[np.ndarray]:
    """One entry per suffix that strings of this text choose."""
    for _, found in pieces(text or b""):
        yield _entries(found.keys, found.spans, row)
        # A second span makes the group's strings be compared one by one.
        yield _entries(found.keys[found.periodic], ~found.spans[found.periodic], row)


def single_strings(packed: bytes, row: int, open_spans: list[int]) -> Iterator[np.ndarray]:
    """One entry per string in the groups that are still open."""
    spans = np.array(open_spans, dtype=np.int64).view(np.uint64)
    for _, found in pieces(unpack(packed)):
        hashes = found.hashes(found.starts(np.flatnonzero(np.isin(found.spans, spans))), LENGTH)
        yield _entries(hashes, hashes, row)


def _heads(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    changed = np.zeros(max(0, len(columns[0]) - 1), dtype=bool)
    for column in columns:
        changed |= column[1:] != column[:-1]
    return np.append(True, changed) if len(columns[0]) else changed


def _sorted(entries: np.ndarray) -> np.ndarray:
    return entries[np.lexsort((entries["span"], entries["key"]))]


def settle_locally(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What one array shows by itself: entries to exchange, those repeated, those still open.

    At most two spans per key go on, whatever the number of documents that
    share it, so a passage that is everywhere costs no more than any other.
    """
    entries = _sorted(entries)
    head = _heads(entries["key"], entries["span"])
    group = np.cumsum(head) - 1
    repeated = np.bincount(group)[group] > 1 if len(entries) else head
    firsts = entries[head]
    firsts["many"] = repeated[head]
    key_head = np.flatnonzero(_heads(firsts["key"]))
    place = np.arange(len(firsts)) - np.repeat(key_head, np.diff(np.append(key_head, len(firsts))))
    return firsts[place < 2], entries[repeated], firsts[place >= 2]


class Levels:
    """A logarithmic family of sorted suffix arrays."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []
        self.matched: list[np.ndarray] = []

    def add(self, array: np.ndarray) -> None:
        """Scan a new array against all levels for equal keys, then merge equal levels."""
        for level in self.levels:
            at = np.searchsorted(level["key"], array["key"])
            hit = level["key"][np.minimum(at, len(level) - 1)] == array["key"]
            if hit.any():
                self.matched.append(np.unique(array["key"][hit]))
        self.levels.append(array)
        while len(self.levels) > 1 and len(self.levels[-1]) * 2 > len(self.levels[-2]):
            last = self.levels.pop()
            self.levels[-1] = _sorted(np.concatenate([self.levels[-1], last]))

    def shared(self) -> np.ndarray:
        """Entries whose key occurs more than once, over all levels."""
        entries = _sorted(np.concatenate(self.levels))
        keys = np.unique(np.concatenate([*self.matched, self.twice()]))
        return entries[np.isin(entries["key"], keys)]

    def twice(self) -> np.ndarray:
        """Keys that one array brought more than once."""
        found = [level["key"][1:][level["key"][1:] == level["key"][:-1]] for level in self.levels]
        return np.unique(np.concatenate(found))


def _marked(repeated: np.ndarray, still_open: np.ndarray) -> np.ndarray:
    """Both kinds of marks together; ``many`` now says which are open."""
    marks = np.concatenate([repeated, still_open])
    marks["many"] = np.arange(len(marks)) >= len(repeated)
    return marks


def match_part(table: pa.Table) -> pa.Table:
    """Merge the arrays of one part and mark what is repeated or still open.

    Marks that the tasks made themselves are passed on.
    """
    levels, marks = Levels(), [np.empty(0, dtype=ENTRY)]
    for blob, settled in zip(table["entries"].to_pylist(), table["settled"].to_pylist(), strict=True):
        entries = np.frombuffer(zstandard.decompress(blob), dtype=ENTRY)
        if settled:
            marks.append(entries)
        else:
            levels.add(entries)
    entries = levels.shared() if levels.levels else marks[0]
    if len(entries):
        head = _heads(entries["key"], entries["span"])
        group, key = np.cumsum(head) - 1, np.cumsum(_heads(entries["key"])) - 1
        repeated = np.bincount(group, 1.0 + entries["many"])[group] > 1
        several = np.bincount(key[head])[key] > 1
        marks.append(_marked(entries[repeated & ~entries["many"]], entries[head & several]))
    found = np.concatenate(marks)
    return pa.table({"row": found["row"], "span": found["span"].view(np.int64), "open": found["many"]})


def find_matches(texts: DataFrame, source: Callable, parts: int) -> DataFrame:
    """Marks of the spans that are repeated, and of those whose strings must be compared.

    ``texts`` has row, data and marks; ``source`` gives the entries of a text from its data.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def deal() -> Iterator[pa.RecordBatch]:
            if not held:
                return
            exchanged, repeated, still_open = settle_locally(np.concatenate(held))
            held.clear()
            for entries, settled in ((exchanged, False), (_marked(repeated, still_open), True)):
                part = (entries["key"] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                if settled:  # their keys no longer matter, so the most common ones are spread
                    part = mix(entries["row"].view(np.uint64)) % np.uint64(parts)
                    order = np.argsort(part, kind="stable")
                    entries, part = entries[order], part[order]
                cuts = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64)).tolist()
                blobs = [
                    {"part": p, "settled": settled, "entries": zstandard.compress(entries[a:b].tobytes(), 1)}
                    for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a
                ]
                yield pa.RecordBatch.from_pylist(
                    blobs, pa.schema([("part", pa.int32()), ("settled", pa.bool_()), ("entries", pa.binary())])
                )

        size = 0
        for batch in batches:
            for row, data, marks in zip(*(batch[c] for c in ("row", "data", "marks")), strict=True):
                for entries in source(data.as_py(), row.as_py(), marks.as_py()):
                    held.append(entries)
                    size += len(entries)
                if size >= ARRAY_ENTRIES:
                    yield from deal()
                    size = 0
        yield from deal()

    arrays = texts.select("row", "data", "marks").mapInArrow(build, "part int, settled boolean, entries binary")
    return arrays.groupBy("part").applyInArrow(match_part, MARKS)


def unpack(packed: bytes) -> bytes:
    return zstandard.decompress(packed) if packed else b""


def row_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("row")


def packed_texts(docs: DataFrame) -> DataFrame:
    """Row key, id and compressed UTF-8 text of every document, to exchange less."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            packed = [packer.compress(t) if t else b"" for t in batch["text"].cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(packed, pa.binary())], ["row", "doc_id", "packed"])

    keyed = docs.select(row_key(), F.col("doc_id").cast("long"), "text")
    return keyed.mapInArrow(pack, "row long, doc_id long, packed binary")


def repeated_spans(text: bytes, repeated: list[int], strings: list[int]) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by repeated strings, as (start, end)."""
    change = np.zeros(len(text) + 1, dtype=np.int64)
    spans, singles = (np.array(v, dtype=np.int64).view(np.uint64) for v in (repeated, strings))
    for at, found in pieces(text) if len(spans) or len(singles) else ():
        whole = np.isin(found.spans, spans)
        np.add.at(change, at + found.first[whole], 1)
        np.add.at(change, at + found.end[whole] - 1 + LENGTH, -1)
        if len(singles):
            starts = found.starts(np.flatnonzero(~whole))
            starts = at + starts[np.isin(found.hashes(starts, LENGTH), singles)]
            np.add.at(change, starts, 1)
            np.add.at(change, starts + LENGTH, -1)
    covered = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered[:-1], [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def remove_long_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, bytes left, total bytes and removed spans of every document.

    Every byte is removed that lies in a string of ``LENGTH`` bytes which also
    starts elsewhere, in the same document or in another.  Strings are judged on
    the input, never across documents.  Null texts count as empty, and texts
    shorter than such a string stay whole.  Repeated rows repeat each other, so
    both lose their long strings; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = packed_texts(docs)
    # The first search reads texts as they are: packing them would start a second Python worker per task.
    whole = docs.select(row_key(), F.col("text").cast("binary").alias("data"), F.lit(None).cast("array<long>").alias("marks"))
    marks = (
        find_matches(whole, suffixes, parts)
        .groupBy("row")
        .agg(
            F.collect_set(F.when(~F.col("open"), F.col("span"))).alias("repeated"),
            F.collect_set(F.when(F.col("open"), F.col("span"))).alias("marks"),
        )
        .checkpoint()
    )
    undecided = texts.join(marks.where(F.size("marks") > 0).select("row", "marks"), "row")
    strings = (
        find_matches(undecided.withColumnRenamed("packed", "data"), single_strings, parts)
        .where("not open")
        .groupBy("row")
        .agg(F.collect_set("span").alias("strings"))
    )
    found = marks.select("row", "repeated").join(strings, "row", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for packed, repeated, single in zip(*(batch[c].to_pylist() for c in ("packed", "repeated", "strings")), strict=True):
                text = unpack(packed)
                spans = repeated_spans(text, repeated or [], single or [])
                ends = [0, *(e for _, e in spans)]
                starts = [*(s for s, _ in spans), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(ends, starts, strict=True)))
                sizes.append(len(text))
                removed.append([{"start": a, "end": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["doc_id", "kept", "n_bytes", "removed"],
            )

    schema = "doc_id long, kept binary, n_bytes long, removed array<struct<start:long,end:long>>"
    return texts.join(found, "row", "left").select("doc_id", "packed", "repeated", "strings").mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is repeated elsewhere, and a digest of what is left."""
    cleaned = remove_long_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
