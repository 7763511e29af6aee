"""Ranked search of a corpus for many items at once, straight from the texts.

There is no index of the documents.  The terms of all items form one
Aho-Corasick automaton, each with a blank on either side so that only whole
terms match, and every task runs it over its share of the texts.  A first scan
counts how many documents hold each term; a second one scores every document
for the items that the found terms belong to, and keeps the best of each item.

Items are searched for in blocks of bounded size, each with its own automaton,
so what is sent to the tasks does not grow with their number.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesflow.session import ship_package

#: Characters of item terms in one automaton.
BLOCK_CHARS = 4_000_000
#: Bytes of text that the automaton reads at once.
PIECE = 1 << 20

#: Letters, digits and all characters beyond ASCII; everything else separates terms.
TERM = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def _pieces(text: bytes) -> Iterator[str]:
    """The text with one character a byte, separators as blanks, cut between terms."""
    text, at = text.translate(_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield f" {text[at:end].decode('latin-1')} "
        at = end


def _matcher(terms: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    # An automaton needs a word; pieces have no line breaks, so this one never matches.
    automaton.add_word("\n", -1)
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.encode().decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def term_counts(automaton: ahocorasick.Automaton, text: bytes) -> tuple[Counter, int]:
    """How often each of the automaton's terms occurs, and how many terms the text has."""
    found, length = Counter(), 0
    for piece in _pieces(text):
        blank = np.frombuffer(piece.encode("latin-1"), dtype=np.uint8) == 32
        length += int(np.count_nonzero(blank[:-1] & ~blank[1:]))
        found.update(map(itemgetter(1), automaton.iter(piece)))
    return found, length


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, list[str]]]]:
    """Items with their distinct terms, a bounded number of characters at a time."""
    terms = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(TERM), F.lit(0))
    distinct = F.array_distinct(F.flatten(F.collect_list(terms))).alias("terms")
    block, size = [], 0
    for row in items.where("item_id is not null").groupBy("item_id").agg(distinct).toLocalIterator():
        block.append((row.item_id, row.terms))
        size += sum(map(len, row.terms))
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def _rank_block(docs: DataFrame, block: list[tuple[int, list[str]]], k: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    numbers = {term: n for n, term in enumerate(dict.fromkeys(t for _, terms in block for t in terms))}
    shared = context.broadcast(list(numbers))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _matcher(shared.value)
        holding, documents, total = np.zeros(len(shared.value), dtype=np.int64), 0, 0
        for batch in batches:
            for text in batch["text"].cast(pa.binary()).to_pylist():
                found, length = term_counts(automaton, text or b"")
                holding[list(found)] += 1
                documents += length > 0
                total += length
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([-2, -1, *held.tolist()], pa.int64()),
                pa.array([total, documents, *holding[held].tolist()], pa.int64()),
            ],
            ["term", "n"],
        )

    # The automaton's terms bound the rows that reach the driver.
    counted = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    sums = {r.term: r.n for r in counted.collect()}
    all_terms, n_docs = sums.get(-2, 0), sums.get(-1, 0)
    weights = np.array(
        [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sums.get(n, 0) + 1))) for n in range(len(numbers))], dtype=np.int64
    )
    # Items of each term, one term after the other.
    links = sorted((numbers[t], i) for i, (_, terms) in enumerate(block) for t in terms)
    owners = np.array([i for _, i in links], dtype=np.int64)
    starts = np.searchsorted([t for t, _ in links], np.arange(len(numbers) + 1))
    outputs = context.broadcast((weights, owners, starts, [item for item, _ in block]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _matcher(shared.value)
        weights, owners, starts, items = outputs.value
        best: list[list[tuple[int, int]]] = [[] for _ in items]
        least = np.ones(len(items), dtype=np.int64)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
                found, length = term_counts(automaton, text or b"")
                if not found:
                    continue
                terms, tf = (np.fromiter(c, np.int64, len(found)) for c in (found.keys(), found.values()))
                norm = 10 + 90 * length * n_docs // all_terms
                gains = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * norm))
                sizes = starts[terms + 1] - starts[terms]
                ends = np.cumsum(sizes)
                at = np.arange(ends[-1]) + np.repeat(starts[terms] - ends + sizes, sizes)
                scores = np.zeros(len(items), dtype=np.int64)
                np.add.at(scores, owners[at], np.repeat(gains, sizes))
                for item in np.flatnonzero(scores >= least).tolist():
                    entry = (int(scores[item]), -doc_id)
                    if len(best[item]) < k:
                        heapq.heappush(best[item], entry)
                    else:
                        heapq.heappushpop(best[item], entry)
                    if len(best[item]) == k:
                        least[item] = best[item][0][0]
        rows = [(items[i], -doc, points) for i, heap in enumerate(best) for points, doc in heap]
        columns = zip(*rows, strict=True) if rows else [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(score, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents for each item, with rank and score; ties go to the smaller doc_id.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``.  A document scores for every distinct term that it shares with an
    item: more for rare terms and repeated ones, less in a long document.
    Documents that share none are not listed, and an item without terms, or one
    that matches nothing, has no rows.  Null texts have no terms.  Rows without
    an id take no part.  The texts of rows that share an item_id count as one
    item; rows that share a doc_id are ranked each on its own.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    items = items.select(F.col("item_id").cast("long"), "text")
    found = None
    for block in _item_blocks(items):
        ranked = _rank_block(docs, block, k)
        found = ranked if found is None else found.union(ranked)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, over the whole corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return rank_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
