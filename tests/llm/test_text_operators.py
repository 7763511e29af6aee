"""Corpus operators against plain Python versions of their rules.

All texts here are made up for the tests, personal data and insults included.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from seriesflow.llm import (
    bpe,
    contamination,
    line_dedup,
    long_repeats,
    main_text,
    near_duplicates,
    personal_data,
    topk,
    toxicity,
    warc,
)

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "A b"), (904, "a  B"), (None, "no id here"), (None, None), (905, "x" * 30_000)]


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema).repartition(3)


def shingles(text):
    words = WORD.findall((text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited_texts(seed, n):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    originals = [[rng.choice(words) for _ in range(rng.randrange(3, 60))] for _ in range(20)]
    for i in range(n):
        text = list(rng.choice(originals))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            text[rng.randrange(len(text))] = f"u{i}"
        yield i, " ".join(text + (rng.choice(originals)[:9] if rng.random() < 0.3 else []))


def versions_of_one_text(seed, n):
    rng = random.Random(seed)
    original = [f"v{i}" for i in range(80)]
    for i in range(n):
        text = list(original)
        for place in rng.sample(range(80), rng.randrange(1, 5)):
            text[place] = f"u{i}"
        yield 1000 + i, " ".join(text)


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 1500])
def test_near_duplicate_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = [*edited_texts(5, 250), *versions_of_one_text(6, 120), *ODD]
    sets = {d: shingles(t) for d, t in rows if d is not None}
    group = {d: d for d in sets}
    for _ in range(8):
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        d: (len(s), group[d]) for d, s in sets.items()
    }
    assert all(r.component_id is None for r in found if r.doc_id is None)


def test_versions_of_a_text_form_one_family_and_leave_no_mixed_lists(spark):
    rng = random.Random(8)
    rows = []
    for i in range(300):
        text = [f"v{j}" for j in range(150)]
        for place in rng.sample(range(150), 8):
            text[place] = f"u{i}"
        rows.append((i, " ".join(text)))
    docs = frame(spark, rows)
    near_duplicates.checkpoint_dir(spark)
    lists = near_duplicates.index_lists(docs, 5).checkpoint()
    texts = near_duplicates.set_texts(docs, lists.select("set_id").distinct(), 5)
    _, families, rest = near_duplicates.text_families(lists, texts, 5)
    # At first they gather round several sets.
    assert rest.count() > 0
    assert families.select("family").distinct().count() == 1
    assert near_duplicates._mixed_lists(rest, families).isEmpty()


def alike_counters(monkeypatch):
    """In a large corpus, so many shingles fall on every counter that these tell nothing."""
    counts = np.zeros(1 << near_duplicates.COUNTERS_LOG2, dtype=np.uint16)
    monkeypatch.setattr(near_duplicates, "shingle_counts", lambda docs, words: counts)


def test_texts_that_only_share_phrases_leave_the_index(spark, monkeypatch):
    alike_counters(monkeypatch)
    phrases = [" ".join(f"p{i}-{j}" for j in range(12)) for i in range(12)]
    rng, rows = random.Random(9), []
    for i in range(60):
        own = [" ".join(f"u{i}-{j}" for j in range(at, at + 90)) for at in (0, 90, 180)]
        rows.append((i, " ".join(f"{part} {phrase}" for part, phrase in zip(own, rng.sample(phrases, 3), strict=True))))
    rows.append((60, rows[0][1] + " and a few more words"))
    near_duplicates.checkpoint_dir(spark)
    lists = near_duplicates.index_lists(frame(spark, rows), 5)
    assert lists.select("set_id").distinct().count() == 2


def test_sets_at_the_least_similarity_link_at_any_size(spark, monkeypatch):
    alike_counters(monkeypatch)
    rows = []
    for n in [*range(1, 60), 400, 1001]:
        words = [f"w{n}-{i}" for i in range(n + 4)]
        # All shingles of the shorter text are in the longer one: three quarters of these, rounded up.
        rows += [(2 * n, " ".join(words)), (2 * n + 1, " ".join(words[: -(-3 * n // 4) + 4]))]
    found = near_duplicates.near_duplicate_groups(frame(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == {d: d - d % 2 for d, _ in rows}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "one two three four five six"), (1, "one two three four five six"), (1, "one two three four five six"), *ODD]
    kept = near_duplicates.drop_near_duplicates(frame(spark, rows)).collect()
    assert Counter(r.doc_id for r in kept) == Counter({1: 1, 900: 1, 901: 1, 902: 1, 903: 1, 905: 1, None: 2})


def test_long_repeats_equal_a_count_of_all_strings(spark):
    rng = random.Random(2)
    parts = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(150, 500))) for _ in range(8)]
    rows = [
        (i, "".join(rng.choice([*parts, parts[0][77:], "xy" * rng.randrange(200), "z" * 199]) for _ in range(rng.randrange(4))))
        for i in range(80)
    ] + [*ODD, (906, "q" * 200)]
    counts = Counter(t[i : i + 200] for _, s in rows for t in [(s or "").encode()] for i in range(len(t) - 199))
    expected = Counter()
    for doc_id, text in rows:
        data = (text or "").encode()
        drop = {i + j for i in range(len(data) - 199) if counts[data[i : i + 200]] > 1 for j in range(200)} if len(data) < 9999 else set(range(len(data)))
        expected[doc_id, bytes(b for i, b in enumerate(data) if i not in drop)] += 1
    found = long_repeats.remove_long_repeats(frame(spark, rows)).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == expected


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    odd = ["<|endoftext|>", "'ll", "  ", "\t\n", "\x1c", "\x85", "é", "½", "中文", "😀", "_", "aaaaaaa", "thethe", "１２"]
    texts = ["".join(rng.choice(odd) if rng.random() < 0.5 else chr(rng.randrange(32, 0x500)) for _ in range(30)) for _ in range(400)]
    rows = [*enumerate(texts), *ODD]
    # The clashing column is replaced.
    encoded = bpe.encode_texts(frame(spark, rows).selectExpr("*", "1 as token_ids"), path)
    library = Tokenizer.from_file(path)
    for row in bpe.decode_tokens(encoded, path).collect():
        assert row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_personal_data_spans(spark):
    text = "é mail a.b@c-d.org, host 300.1.1.1 or 10.0.0.255, card 4111 1111 1111 1111 not 4111 1111 1111 1112, +1 (234) 567-8901; account DE89 3704 0044 0532 0130 00"
    rows = [(1, text), *ODD]
    found = {r.doc_id: r for r in personal_data.find_personal_data(frame(spark, rows)).collect()}
    named = [(s.kind, text[s.start : s.end]) for s in found[1].spans]
    assert named == [
        ("email", "a.b@c-d.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (234) 567-8901"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
    ]
    assert [s.kind for s in found[1].base_spans] == ["email", "ip", "card", "phone"]
    assert len(found[1].spans) == 5 and found[900].spans == [] and found[905].spans == []


def test_boilerplate_lines_by_exact_site_counts(spark):
    rng = random.Random(6)
    lines = [f"this line is number {i}" for i in range(30)]
    rows = [(i, "\n".join(rng.choices(lines, range(1, 31), k=4)) + "\nshort\n \t\n\n" + f"own {i} " * 50, f"s{rng.randrange(14)}", 0) for i in range(150)]
    rows += [(d, t, None, None) for d, t in ODD]
    sites = defaultdict(set)
    for _, text, site, _ in rows:
        for line in (text or "").split("\n"):
            sites[line].add(site) if site else None
    docs = frame(spark, rows, "doc_id long, text string, source string, n_chars long")
    cleaned = line_dedup.drop_widespread_lines(docs, min_sites=10).collect()
    stays = lambda line: not line.strip() or len(sites[line]) < 10
    expected = Counter((d, None if t is None else "\n".join(filter(stays, t.split("\n")))) for d, t, *_ in rows)
    assert Counter((r.doc_id, r.text) for r in cleaned) == expected
    assert any(r.n_removed_lines for r in cleaned)


def test_texts_copied_to_many_sites_stay_whole(spark):
    footer = "all rights reserved by the owner"
    article = [f"paragraph {i} of an article that many sites copy" for i in range(6)]
    copies = [(i, "\n".join(article), f"s{i % 14}") for i in range(40)]
    edited = [(100 + i, "\n".join([*article[:3], f"edited by the site with number {i}", *article[4:]]), f"s{i % 14}") for i in range(40)]
    own = [(200 + i, f"own {i} " * 50, f"s{i}") for i in range(14)]
    with_footer = [(d, f"{text}\n{footer}", site) for d, text, site in copies + edited + own]
    docs = frame(spark, [*with_footer, (300, f"a stub\n{footer}", "s1")], "doc_id long, text string, source string")
    cleaned = {r.doc_id: r.text for r in line_dedup.drop_widespread_lines(docs).collect()}
    assert cleaned == {d: text for d, text, _ in copies + edited + own} | {300: "a stub"}


@pytest.mark.parametrize("own_lines", [8, 20])
def test_a_menu_that_outweighs_the_text_is_removed(spark, own_lines):
    rng = random.Random(own_lines)
    sentence = lambda: " ".join(f"word{rng.randrange(5000)}" for _ in range(6))
    menu = [f"{name} and all about {name} on this site" for name in ("news", "sport", "art", "food", "travel", "cars", "homes", "jobs", "games", "maps")]
    pages = [(i, [sentence() for _ in range(own_lines)], f"s{i % 20}") for i in range(200)]
    # Copies of one text with a word changed in every other line have few lines in common, but no text of their own.
    story = [sentence() for _ in range(8)]
    copies = [(1000 + i, [f"{line} changed{i}x{n}" if (n + i) % 2 else line for n, line in enumerate(story)], f"s{i % 20}") for i in range(60)]
    rows = [(d, "\n".join(menu + text), site) for d, text, site in pages] + [(d, "\n".join(text), site) for d, text, site in copies]
    cleaned = line_dedup.drop_widespread_lines(frame(spark, rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in cleaned} == {d: "\n".join(text) for d, text, _ in pages + copies}
    assert sum(r.n_removed_lines for r in cleaned) == 2000


def test_contaminated_documents(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    rows = [(1, f"before {item} after"), (2, "alpha beta gamma delta epsilon zeta"), (3, item.upper()), *ODD]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (7, item)], "item_id long, text string")
    found = contamination.find_contamination(frame(spark, rows), benchmark).collect()
    assert Counter((r.doc_id, r.item_id, r.containment) for r in found) == Counter({(1, 7, 1.0): 2, (3, 7, 1.0): 2})
    kept = contamination.drop_contaminated(frame(spark, rows), benchmark).collect()
    assert Counter(r.doc_id for r in kept) == Counter([2, *(d for d, _ in ODD)])
    assert contamination.drop_contaminated(frame(spark, rows), benchmark.limit(0)).count() == len(rows)


def test_top_k_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(8)
    vectors = rng.integers(-3, 4, (700, 6))
    rows = [(i, v) for i, v in enumerate(vectors.astype(float).tolist())] + [(1000, None), (1050, [1.0, None]), (1100, [float("nan")])]
    data = frame(spark, rows, "vec_id long, v array<double>")
    found = topk.top_k(data, data.where("vec_id % 50 = 0"), 5).collect()
    expected = set()
    for q in range(0, 700, 50):
        ranked = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(700) if i != q)[:5]
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(ranked)}
    assert {tuple(r) for r in found} == expected


def test_pages_lose_furniture_and_host_boilerplate(spark):
    page = "<nav>Menu</nav><article><h1>T &amp; U</h1><p>a <i>b</i><p class='ad'>buy<p>c<section id=comments>no</section></article><footer>f</footer>"
    bare = "<body><div>Welcome to our very nice site</div><div>{}</div></body>"
    rows = [(1, "http://a/1", page), (2, "http://b/1", bare.format("first story")), (3, "http://b/2", bare.format("second story")), (4, None, None), (5, "", "")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(frame(spark, rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "T & U\na b\nc", 2: "first story", 3: "second story", 4: "", 5: ""}


def test_repetition_decides_on_text_beside_an_article(spark):
    page = (
        "<div>Daily News</div><div>{0} opens this story</div><article><p>{0} goes on<p>All of this text is free to copy</article>"
        "<div>We wish all of our readers a good week</div>"
    )
    rows = [(i, f"http://a/{i}", page.format(name)) for i, name in enumerate(["Ann", "Bob", "Cy"])]
    found = {r.page_id: r.text for r in main_text.extract_main_text(frame(spark, rows, "page_id long, url string, html string")).collect()}
    assert found == {
        i: f"{name} opens this story\n{name} goes on\nAll of this text is free to copy" for i, name in enumerate(["Ann", "Bob", "Cy"])
    }


@pytest.mark.parametrize("page, expected", [
    ("<html class=has-search><body class='single no-sidebar'><nav>Menu</nav><article>a story</article></body></html>", "a story"),
    ("<body class=no-sidebar><div>a story</div><footer>f</footer></body>", None),
    ("<article><p class='share-price'>12 euros<div class=\"search-results big\">found<p id=notice-period>a month<p class='big notice'>x</article>",
     "12 euros\nfound\na month"),
    ("<div>Site</div><div class='with-sidebar'><p>Menu</p><article><p>a long story<p class=ad>buy</article></div>", "a long story"),
    ("<main class=widget><h1>Title</h1><div id=no-comments><article>a long story</article></div></main>", "Title\na long story"),
    ("<article>a long story<div class=comments><article>nice</article><article>so nice</article></div></article>", "a long story"),
    ("<article>a long story</article><div class=sidebar hidden><article>a much, much longer story</article></div>", "a long story"),
])
def test_page_and_wrapper_names_do_not_hide_the_article(page, expected):
    blocks = main_text.page_blocks(page)
    if expected is None:
        assert blocks == [(main_text.FRAME, "a story"), (main_text.MARKED, "f")]
    else:
        assert "\n".join(text for zone, text in blocks if zone == main_text.ARTICLE) == expected


def test_archives_keep_equal_payloads_once(spark, tmp_path):
    long_page = "é" * 600
    rows = [(1, "u1", long_page), (2, "u 2\n", long_page), (3, None, long_page), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (None, "u", long_page)]
    pages = warc.with_revisits(frame(spark, rows, "page_id long, url string, html string"))
    records = warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}").checkpoint()).collect()
    assert {r.page_id: (r.record_type, r.refers_to) for r in records} == {
        1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None), None: ("response", None), **{i: ("response", None) for i in (4, 5, 6)}
    }
    payloads = {p: (h or "").encode() for p, _, h in rows}
    for r in records:
        assert (r.payload_bytes, r.payload_digest) == (len(payloads[r.page_id]), hashlib.sha1(payloads[r.page_id]).hexdigest())
        assert r.payload == (None if r.record_type == "revisit" else payloads[r.page_id])


def test_toxic_documents_are_found_on_held_out_rows(spark):
    rng = random.Random(9)
    words = [f"{a}{b}o" for a in ("ma", "te", "ri", "su") for b in ("lan", "ver", "din", "pos", "gul")]
    rows, labels = [], []
    for i in range(700):
        text = rng.choices(words, k=40) + [f"x{i % 7}yz{rng.choice('abcdefg')}{i}"]
        toxic = i % 5 == 0
        for _ in range(3 * toxic):
            text.insert(rng.randrange(40), "grobnik" + rng.choice(["a", "en", "os", "ul"]))
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = frame(spark, rows + ODD)
    tagger = toxicity.learn_toxicity(docs, frame(spark, labels + [(900, None), (None, 1)], "doc_id long, toxic int"))
    scored = toxicity.score_toxicity(docs.withColumn("held", toxicity.is_held_out()), tagger).collect()
    assert len(scored) == len(rows) + len(ODD) and all(0 <= r.toxicity <= 1 for r in scored)
    held = [r for r in scored if r.held and r.doc_id < 700]
    assert np.mean([(r.toxicity >= 0.3) == (r.doc_id % 5 == 0) for r in held]) > 0.95
    assert all(r.text[s.start : s.end].startswith("grobnik") for r in held for s in r.toxic_spans)


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicate_groups, near_duplicates.drop_near_duplicates, long_repeats.remove_long_repeats,
    personal_data.find_personal_data,
])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0
