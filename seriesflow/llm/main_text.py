"""Main text of web pages, from their markup and from what a host repeats.

Markup settles most text: an article's blocks are kept, and text inside menus,
footers, adverts, forms and the like is dropped.  Text outside articles and
without such marks is judged by repetition, on pages with and without an article.  The word streams of a host's pages
are concatenated and sorted into a suffix array, where runs of words that occur
on distinct pages stand side by side; those runs are boilerplate, and what is
left of a block is its unique text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.shingles import mix, powers
from seriesflow.session import ship_package

#: Words that a run needs to count as long enough to be boilerplate.
LEAST_RUN = 5

#: Words of one host that a task sorts at once.
STREAM_WORDS = 1 << 20

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
CONTENT = frozenset(["article", "main"])
FURNITURE = frozenset("head nav header footer aside form button select dialog menu iframe object svg".split())
#: Elements that hold the whole page or its content, whatever their class, id or role says.
PAGE = frozenset(["html", "body", "main"])
#: Words in a class, id or role that mark an element as furniture.  Inside an article
#: only whole names count, since "share-price" or "search-results" may hold its text.
MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie"
    " cookies disqus footer login menu modal nav navbar navigation newsletter notice notices pager pagination popup"
    " promo promotion related respond search share sharing sidebar signup social sponsor sponsored subscribe widget"
    .split()
)

TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(?P<raw>script|style|noscript|template|textarea)\b[^>]*>(?:.*?</(?P=raw)\s*>|.*)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>"""
    r"|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

#: WRAPPER is furniture by its class, id or role only.  Each article in one has a zone of its own, above WRAPPER.
ARTICLE, FRAME, MARKED, WRAPPER = range(4)


def _furniture_zone(tag: str, attributes: str, in_article: bool) -> int | None:
    """MARKED or WRAPPER for furniture, None for other elements."""
    if tag in FURNITURE:
        return None if in_article and tag == "header" else MARKED
    if not attributes:
        return None
    if HIDDEN.search(attributes):
        return MARKED
    names = "" if tag in PAGE else " ".join(name.strip("\"'") for name in NAMES.findall(attributes)).lower()
    return WRAPPER if names and not MARKS.isdisjoint(names.split() if in_article else re.split(r"[^a-z]+", names)) else None


def _settle_wrapped(blocks: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Blocks with wrappers resolved to articles and furniture.

    An article in a wrapper is the page's own if it is longer than the text
    outside wrappers.  Comments and teasers are articles too, but shorter.
    """
    sizes: dict[int, int] = {}
    for zone, text in blocks:
        sizes[zone] = sizes.get(zone, 0) + len(text)
    beside = sizes.get(ARTICLE) or sizes.get(FRAME, 0)
    own = {zone for zone, size in sizes.items() if zone > WRAPPER and size > beside}
    return [(ARTICLE if zone in own else min(zone, MARKED), text) for zone, text in blocks]


def page_blocks(page: str) -> list[tuple[int, str]]:
    """Blocks of visible text in page order, each with the zone that it lies in."""
    blocks: list[tuple[int, str]] = []
    pieces: list[str] = []
    open_tags: list[tuple[str, int]] = []
    last_zone = WRAPPER

    def flush() -> None:
        if text := " ".join("".join(pieces).split()):
            blocks.append((open_tags[-1][1] if open_tags else FRAME, text))
        pieces.clear()

    def close(tag: str) -> None:
        for i in range(len(open_tags) - 1, -1, -1):
            if open_tags[i][0] == tag:
                flush()
                del open_tags[i:]
                return

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            pieces.append(html.unescape(page[at : token.start()]))
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            pieces.append(" ")
        if token["end"]:
            close(tag)
        elif tag not in VOID:
            if tag == "body":
                close("head")
            if tag not in INLINE:
                close("p")
            zone = open_tags[-1][1] if open_tags else FRAME
            if zone != MARKED:
                furniture = _furniture_zone(tag, token["attributes"].strip(), zone == ARTICLE or zone > WRAPPER)
                if furniture is not None:
                    flush()
                    zone = furniture
                if tag in CONTENT and zone == FRAME:
                    zone = ARTICLE
                elif tag in CONTENT and zone == WRAPPER:
                    zone = last_zone = last_zone + 1
            if tag not in INLINE or zone in (MARKED, WRAPPER):
                open_tags.append((tag, zone))
    pieces.append(html.unescape(page[at:]))
    flush()
    return _settle_wrapped(blocks)


def suffix_order(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of a word stream, sorted by ``depth`` words or more, and the rank of each suffix."""
    _, rank = np.unique(words, return_inverse=True)
    order, reach = np.argsort(rank, kind="stable"), 1
    while reach < depth:
        step = min(reach, depth - reach)
        following = np.append(rank[step:], np.full(step, -1))
        order = np.lexsort((following, rank))
        changed = (np.diff(rank[order]) != 0) | (np.diff(following[order]) != 0)
        rank = np.empty_like(rank)
        rank[order] = np.append(0, np.cumsum(changed))
        reach += step
    return order, rank


def _word_ids(words: list[str]) -> np.ndarray:
    """A 64-bit id per word, the same in every task."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer("\n".join([*words, ""]).encode(), dtype=np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.append(0, ends[:-1] + 1)
    total = np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * powers(0x9E3779B97F4A7C15, len(data)))
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    return mix((total[ends] - before) * powers(pow(0x9E3779B97F4A7C15, -1, 1 << 64), len(data))[starts])


def _undecided_words(block: str) -> np.ndarray:
    """Word ids of a block, filled up so that a short one is a run of its own."""
    words = _word_ids(block.split())
    return np.append(words, np.zeros(max(0, LEAST_RUN - len(words)), dtype=np.uint64))


def _runs(words: np.ndarray) -> np.ndarray:
    """A 64-bit id of the run of ``LEAST_RUN`` words that starts at each word."""
    n = len(words) - LEAST_RUN + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    return mix(sum(words[i : i + n] * powers(0xD1342543DE82EF95, LEAST_RUN + 1)[i + 1] for i in range(LEAST_RUN)))


def repeated_in_stream(streams: list[np.ndarray], pages: list[int]) -> Iterator[tuple[int, int, int]]:
    """Runs of words in a host's streams: their id, and the least and greatest page they are on."""
    words = np.concatenate(streams)
    owner = np.repeat(np.array(pages, dtype=np.int64), [len(s) for s in streams])
    inside = np.concatenate([np.arange(len(s), 0, -1) for s in streams]) >= LEAST_RUN
    order, rank = suffix_order(words, LEAST_RUN)
    order = order[inside[order]]
    if len(order):
        heads = np.flatnonzero(np.append(True, np.diff(rank[order]) != 0))
        ids = _runs(words)[order[heads]].view(np.int64)
        least, most = (f.reduceat(owner[order], heads) for f in (np.minimum, np.maximum))
        yield from zip(ids.tolist(), least.tolist(), most.tolist(), strict=True)


PARSED = (
    "page_id long, url string, page long, host string, blocks array<string>, undecided array<boolean>,"
    " frame array<string>, marked array<string>"
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Blocks of each page that are not furniture, which of them are undecided, those alone, and the furniture.

    Blocks in an article are settled; repetition decides on those outside.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[list] = [[], [], [], []]
            for source in batch["html"].to_pylist():
                blocks = page_blocks(source or "")
                own = [(text, zone == FRAME) for zone, text in blocks if zone != MARKED]
                frame, marked = ([t for z, t in blocks if z == zone] for zone in (FRAME, MARKED))
                for column, found in zip(held, ([t for t, _ in own], [o for _, o in own], frame, marked), strict=True):
                    column.append(found)
            texts = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("page_id", "url", "page", "host")),
                 *(pa.array(c, t) for c, t in zip(held, (texts, pa.list_(pa.bool_()), texts, texts), strict=True))],
                ["page_id", "url", "page", "host", "blocks", "undecided", "frame", "marked"],
            )

    keyed = pages.select(
        F.col("page_id").cast("long"), "url", F.xxhash64("page_id", "url", "html").alias("page"),
        F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host"), "html",
    )
    return keyed.mapInArrow(parse, PARSED)


def host_boilerplate(parsed: DataFrame) -> DataFrame:
    """(host, run) for every run of words outside articles that two pages of a host share.

    Each task sorts the pages that it holds, host by host; the runs of all
    tasks are then merged by their ids.  A host of any size is therefore spread
    over all tasks, and only its distinct runs are exchanged.
    """

    def sort_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[list, list]] = {}
        size = 0

        def found() -> Iterator[pa.RecordBatch]:
            for host, (streams, pages) in held.items():
                if rows := list(repeated_in_stream(streams, pages)):
                    runs, least, most = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([host] * len(runs)), *(pa.array(c, pa.int64()) for c in (runs, least, most))],
                        ["host", "run", "least", "most"],
                    )
            held.clear()

        for batch in batches:
            for host, page, *blocks in zip(*(batch[c].to_pylist() for c in ("host", "page", "frame", "marked")), strict=True):
                for words in [*map(_undecided_words, blocks[0]), *(_word_ids(b.split()) for b in blocks[1])]:
                    if len(words) >= LEAST_RUN:
                        streams, pages = held.setdefault(host, ([], []))
                        streams.append(words)
                        pages.append(page)
                        size += len(words)
            if size >= STREAM_WORDS:
                yield from found()
                size = 0
        yield from found()

    runs = parsed.select("host", "page", "frame", "marked").mapInArrow(sort_streams, "host string, run long, least long, most long")
    merged = runs.groupBy("host", "run").agg(F.min("least").alias("least"), F.max("most").alias("most"))
    return merged.where("least < most").select("host", "run")


def _unique_text(blocks: list[str], undecided: list[bool], repeated: set[int]) -> str:
    """The blocks, the undecided ones without the words that repeated runs cover."""
    kept = []
    for block, judged in zip(blocks, undecided, strict=True):
        if not judged or not repeated:
            kept.append(block)
            continue
        words = block.split()
        runs = _runs(_undecided_words(block)).view(np.int64).tolist()
        covered = {i + j for i, run in enumerate(runs) if run in repeated for j in range(LEAST_RUN)}
        if text := " ".join(w for i, w in enumerate(words) if i not in covered):
            kept.append(text)
    return "\n".join(kept)


def _frame_runs(parsed: DataFrame) -> DataFrame:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                sorted({r for block in frame for r in _runs(_undecided_words(block)).view(np.int64).tolist()})
                for frame in batch["frame"].to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["host"], batch["page"], pa.array(found, pa.list_(pa.int64()))], ["host", "page", "runs"]
            )

    listed = parsed.select("host", "page", "frame").mapInArrow(runs, "host string, page long, runs array<long>")
    return listed.select("host", "page", F.explode("runs").alias("run")).distinct()


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, main text and its length in code points, for every page.

    White space inside a block becomes one blank, and blocks are joined by line
    breaks.  A null or empty page, or one without main text, has an empty text.
    Text beside an article stays if it is neither furniture nor repeated on the
    host.  Pages without a url count as one host.  Equal rows are one page, so they do
    not make each other's text boilerplate; every row is returned.
    """
    ship_package(pages.sparkSession)
    parsed = parse_pages(pages)
    repeated = (
        _frame_runs(parsed)
        .join(host_boilerplate(parsed), ["host", "run"], "left_semi")
        .groupBy("page")
        .agg(F.collect_list("run").alias("repeated"))
    )

    def unique(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                _unique_text(blocks, undecided, set(runs or ()))
                for blocks, undecided, runs in zip(*(batch[c].to_pylist() for c in ("blocks", "undecided", "repeated")), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    judged = parsed.join(repeated, "page", "left").select("page_id", "url", "blocks", "undecided", "repeated")
    texts = judged.mapInArrow(unique, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readable article of every crawled page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
