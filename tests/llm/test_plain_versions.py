"""Corpus operators against slow, plain versions, with limits small enough to reach every branch.

All texts, addresses and numbers here are made up for the tests.
"""

import itertools
import math
import random
import re
import struct

import numpy as np
import pytest

from seriesflow.llm import personal_data, topk, toxicity, warc


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    """Base spans by one left-to-right search per kind."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), i, m.end(), kind) for i, (kind, pattern, holds) in enumerate(rules)
             for m in re.finditer(pattern, text) if holds(m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


@pytest.mark.parametrize("block", [1, 3, 128])
def test_personal_data_equals_a_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(personal_data, "BLOCK_SPANS", block)
    rng = random.Random(block)
    parts = ["a@b.c", "x.y+z@q-r.org.", "10.0.0.1", "1.2.3.400", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (234) 567-8901",
             "+49", " ", " ", ", ", "é", "7", ".", "@", "-", "12.5", "card ", "\n"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(40)))) for i in range(300)]
    rows += [(1000, None), (1001, "10.0.0.1 " * 700), (1001, "10.0.0.1 " * 700)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert [(s.kind, s.start, s.end) for s in r.base_spans] == plain_spans(r.text or ""), r.text


def test_top_k_over_many_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 90)
    monkeypatch.setattr(topk, "QUERY_ROWS", 6)
    monkeypatch.setattr(topk, "LEAF_ROWS", 8)
    vectors = np.random.default_rng(3).integers(-4, 5, (600, 5))
    data = spark.createDataFrame(list(enumerate(vectors.astype(float).tolist())), "vec_id long, v array<double>")
    expected = set()
    for q in range(0, 600, 25):
        ranked = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(600) if i != q)[:5]
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(ranked)}
    assert {tuple(r) for r in topk.top_k(data, data.where("vec_id % 25 = 0"), 5).collect()} == expected
    assert topk.top_k(data.limit(0), data.limit(0), 5).count() == 0


def test_marginals_equal_those_of_all_taggings():
    odds, together = [-1.5, 0.3, 2.0, -0.2, 0.9, -3.0], 0.8
    weight = dict.fromkeys(range(len(odds)), 0.0)
    total = 0.0
    for tags in itertools.product((0, 1), repeat=len(odds)):
        w = math.exp(sum(o * t for o, t in zip(odds, tags)) + together * sum(a * b for a, b in itertools.pairwise(tags)))
        total += w
        for i, t in enumerate(tags):
            weight[i] += w * t
    found = toxicity.Tagger({}, -2.0, together).marginals(odds)
    assert found == pytest.approx([w / total for w in weight.values()])


@pytest.mark.parametrize("frequent", [0, 1, 1000])
def test_revisits_refer_to_the_latest_equal_page(spark, monkeypatch, frequent):
    monkeypatch.setattr(warc, "FREQUENT_PAYLOADS", frequent)
    rng = random.Random(frequent)
    payloads = [c * n for c in "abc" for n in (999, 1000, 1500)] + [None, ""]
    rows = [(i, f"u{i}", rng.choice(payloads)) for i in range(200)] + [(None, None, "a" * 1500), (7, "again", "d" * 1000)]
    latest = {}
    for page, _, html in rows:
        if page is not None and len(html or "") >= 1000:
            latest[html] = max(page, latest.get(html, page))
    found = warc.with_revisits(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = [(p, u, h, latest[h] if p is not None and h in latest and latest[h] != p else None) for p, u, h in rows]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_pages_that_share_nothing_spread_over_tasks(spark):
    pages = spark.range(400).selectExpr("id page_id", "'u' url", "'short' html")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = [r["count"] for r in warc.with_revisits(pages).selectExpr("spark_partition_id() p").groupBy("p").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum(sizes) == 400 and max(sizes) < 100


def test_directory_with_64_bit_fields():
    """A directory whose member lies beyond 4 GB, read from a file that holds only its end."""
    size, header, start = 5 << 30, 6 << 30, 7 << 30
    extra = struct.pack("<HHQQQ", 1, 24, size, size, header)
    entry = b"PK\1\2" + struct.pack("<HHHHHHIIIHHHHHII", 45, 45, 0, 0, 0, 0, 0, 2**32 - 1, 2**32 - 1, 1, len(extra), 0, 0, 0, 0, 2**32 - 1)
    directory = entry + b"m" + extra
    wide = b"PK\6\6" + struct.pack("<QHHIIQQQQ", 44, 45, 45, 0, 0, 1, 1, len(directory), start)
    locator = b"PK\6\7" + struct.pack("<IQI", 0, start + len(directory), 1)
    end = b"PK\5\6" + struct.pack("<HHHHIIH", 0, 0, 2**16 - 1, 2**16 - 1, 2**32 - 1, 2**32 - 1, 0)
    tail = directory + wide + locator + end

    def read(at, n):
        missing = max(0, start - at)
        return b"\0" * min(n, missing) + tail[max(0, at - start) : max(0, at + n - start)]

    assert warc.zip_directory(read, start + len(tail)) == {"m": warc.Member(0, header, size, size)}


def test_toxicity_without_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for table in (docs, docs.limit(0)):
        scores = toxicity.score_toxicity(table, toxicity.learn_toxicity(table, labels)).collect()
        assert len(scores) == table.count() and all(0 <= r.toxicity < 0.3 and r.toxic_spans == [] for r in scores)
