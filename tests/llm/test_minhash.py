"""Near copies against all pairs compared in plain Python.  All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from seriesflow.llm import minhash, near_duplicates

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "A b"), (904, "a  B"), (None, "no id here at all"), (None, None), (905, "x" * 30_000)]


def shingles(text):
    words = WORD.findall((text or "").encode().lower())
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def expected(rows):
    """doc_id: (number of shingles, smallest linked id), by comparing every pair."""
    sets = {doc: shingles(text) for doc, text in rows if doc is not None}
    group = {doc: doc for doc in sets}
    for x in sorted(sets):
        for y in sorted(sets):
            both = len(sets[x] & sets[y])
            if x < y and sets[x] and sets[y] and 100 * both >= 85 * len(sets[x] | sets[y]) and group[x] != group[y]:
                low, high = sorted((group[x], group[y]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def edited(seed, n, length, first_id, edits):
    """Copies of one text with a few words replaced."""
    rng = random.Random(seed)
    original = [f"v{seed}-{rng.randrange(10_000)}" for _ in range(length)]
    for i in range(n):
        text = list(original)
        for place in rng.sample(range(length), rng.choice(edits)):
            text[place] = f"u{rng.randrange(10 ** 9)}"
        yield first_id + i, " ".join(text)


@pytest.fixture(scope="module")
def rows():
    found = [*ODD, *edited(1, 60, 120, 0, [1, 2, 4, 6, 8]), *edited(2, 40, 40, 100, [0, 0, 1, 2]), *edited(3, 20, 9, 200, [0, 1])]
    # A chain: each text replaces the next few words of the one before, so its ends are far apart.
    words = [f"c{i}" for i in range(100)]
    for step in range(12):
        words[step * 7] = f"d{step}"
        found.append((300 + step, " ".join(words)))
    return found


def test_groups_equal_those_of_all_pairs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = minhash.near_copies(docs.selectExpr("*", "'x' as n_shingles", "1 as component_id", "2 as size")).collect()
    assert len(got) == len(rows)
    named = {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None}
    assert named == expected(rows)
    assert len({c for _, c in named.values()}) < len(named) - 50
    assert all(r.kept == (r.doc_id is None or r.doc_id == r.component_id) for r in got)
    assert all(r.component_id is None for r in got if r.doc_id is None)


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(5, "one two three four"), (5, "one two three four"), (7, "One two  three four")], "doc_id long, text string")
    assert sorted(tuple(r) for r in minhash.near_copies(docs).collect()) == [(5, 2, 5, True), (5, 2, 5, True), (7, 2, 5, False)]
    assert minhash.near_copies(docs.limit(0)).collect() == []


def test_entries_agree_as_often_as_their_hashes_should():
    rng = np.random.default_rng(5)
    entries = []
    for _ in range(400):
        pool = rng.integers(0, 1 << 63, 1150, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        # 850 of 1,150 shingles in common: a similarity of 0.739.
        entries.append(minhash.collections(pool[:1000]) == minhash.collections(np.concatenate([pool[:850], pool[1000:]])))
    assert np.mean(entries) == pytest.approx((850 / 1150) ** minhash.HASHES, abs=0.02)


def test_long_sets_are_hashed_in_pieces(monkeypatch):
    shingles = np.random.default_rng(6).integers(0, 1 << 63, 5000, dtype=np.uint64)
    whole = minhash.collections(shingles)
    monkeypatch.setattr(minhash, "PIECE", 700)
    assert np.array_equal(minhash.collections(shingles), whole)


def test_each_set_is_first_compared_with_one_other(spark, rows, monkeypatch):
    counts = []

    def counted(pairs, texts, words):
        counts.append(pairs.count())
        return near_duplicates.compared(pairs, texts, words)

    monkeypatch.setattr(minhash, "compared", counted)
    copies = spark.createDataFrame([r for r in rows if r[0] is not None and r[0] < 200], "doc_id long, text string")
    minhash.near_copies(copies).collect()
    assert counts[0] < copies.select("text").distinct().count()


@pytest.mark.parametrize("seed", range(3))
def test_components_of_chains_stars_and_random_links(spark, seed):
    rng = random.Random(seed)
    ids = rng.sample(range(-10 ** 6, 10 ** 6), 700)
    chain, star, others = ids[:200], ids[200:400], ids[400:]
    links = [*zip(chain, chain[1:]), *((star[0], x) for x in star[1:]), *((rng.choice(others), rng.choice(others)) for _ in range(170))]
    links = [(i % 7 == 0 and "x" or "y", a, b) for i, (a, b) in enumerate(links)]
    expected = set()
    for graph in "xy":
        group = {n: n for g, a, b in links if g == graph and a != b for n in (a, b)}
        for g, a, b in links:
            if g == graph and a != b and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {n: low if c == high else c for n, c in group.items()}
        expected |= {(graph, n, c) for n, c in group.items()}
    got = near_duplicates.components(spark.createDataFrame(links, "graph string, a long, b long"), "graph").collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
