"""Ranked search against a plain version of its rules.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from seriesflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def expected(docs, items, k=10):
    counts = [(doc, Counter(terms(text))) for doc, text in docs if doc is not None]
    held = [c for _, c in counts if c]
    total = sum(c.total() for c in held)
    spread = Counter(t for c in held for t in c)
    wanted = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(terms(text))
    rows = []
    for item, own in wanted.items():
        scores = []
        for doc, found in counts:
            points = 0
            for t in own & set(found):
                m = 10 + 90 * found.total() * len(held) // total
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * spread[t] + 1)))
                points += weight * (10**9 * found[t] // (1000 * found[t] + 8 * m))
            if points > 0:
                scores.append((-points, doc))
        rows += [(item, rank + 1, doc, -points) for rank, (points, doc) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


@pytest.fixture
def corpus():
    rng = random.Random(8)
    words = ["Ä", "ä", "Straße", "re-read", "a_b", "x1", "don't", "İ", "naïve", "中文", "THE", "the", *(f"w{i}" for i in range(40))]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 80))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "?! \x00"), (None, "w1 w2"), (203, docs[0][1]), (204, docs[0][1]), (205, "w3 " * 40_000)]
    items = [(i, text(rng.randrange(1, 9))) for i in range(25)] + [(30, None), (31, "..."), (32, "nowhere"), (None, "w1"), (3, "w7 w8")]
    return docs, items


@pytest.mark.parametrize(("piece", "block"), [(1 << 20, 4_000_000), (50, 60)])
def test_ranks_equal_the_plain_version(spark, corpus, monkeypatch, piece, block):
    monkeypatch.setattr(lexical_search, "PIECE", piece)
    monkeypatch.setattr(lexical_search, "BLOCK_CHARS", block)
    docs, items = corpus
    got = lexical_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as item_id").repartition(3),
        spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 as doc_id", "'t' as terms"),
    )
    assert sorted(tuple(r) for r in got.select("item_id", "rank", "doc_id", "score").collect()) == expected(docs, items)


def test_empty_tables(spark, corpus):
    docs = spark.createDataFrame(corpus[0], "doc_id long, text string")
    items = spark.createDataFrame(corpus[1], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).collect() == []
    assert lexical_search.rank_documents(docs, items.limit(0)).collect() == []


def test_terms_are_counted_across_pieces(monkeypatch):
    monkeypatch.setattr(lexical_search, "PIECE", 3)
    matcher = lexical_search._matcher(["a", "ab", "é"])
    found, length = lexical_search.term_counts(matcher, "ab  A,é abc a ".encode())
    assert (dict(found), length) == ({0: 2, 1: 1, 2: 1}, 5)
