"""Toxic spans and document scores from a linear-chain conditional random field.

Labels only say which documents are toxic.  Every word of a clean document is
therefore labelled clean, and a word of a toxic document is labelled toxic when
one of its beginnings is typical of toxic documents.  The field learns from
these words and tags every word of a text with the probability that it belongs
to a toxic span; a document's score follows from its words' probabilities.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.shingles import shingle_sets
from seriesflow.session import ship_package

#: The model is fitted on at most so many labelled documents, those with the
#: smallest hashes of their ids, and only on texts of at most so many characters.
SAMPLE_DOCS, SAMPLE_CHARS = 8_000, 20_000

#: A beginning is typical of toxic documents from this share of its documents
#: on, if at least this share of all toxic documents has it.
TYPICAL, COMMON = 0.5, 0.03

WINDOW, ROUNDS, PENALTY = 24, 80, 1e-3

#: A word at these log odds or below is taken as clean, so the words before and
#: after it are tagged apart, and many ordinary words do not add up to evidence.
QUIET = -2.0

WORDS = re.compile(r"[^\W\d_]+")
REMEMBERED = 500_000


def beginnings(word: str) -> list[str]:
    """The whole word, marked as such, and its first three to seven letters."""
    return [word + "$", *(word[:n] for n in range(3, min(len(word), 7) + 1))]


@dataclass
class Tagger:
    """Weights of a two-state chain: one per beginning, a bias and a bonus for neighbours."""

    weights: dict[str, float]
    bias: float
    together: float
    scale: tuple[float, float, float] = (0.0, 0.0, 0.0)
    known: dict[str, float] = field(default_factory=dict)
    openings: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        # Above QUIET, one of a word's six weights or fewer makes up a sixth of the way from the bias.
        least = (QUIET - self.bias) / 6
        self.openings = frozenset(b[:3] for b, w in self.weights.items() if w >= least)

    def odds(self, word: str) -> float:
        """Log odds of one lower-case word, apart from its neighbours."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            found = self.known[word] = self.bias + sum(self.weights.get(b, 0.0) for b in beginnings(word))
        return found

    def marginals(self, odds: list[float]) -> list[float]:
        """Probability of each word in a run to be toxic, by the forward-backward rule."""
        bonus, ahead, clean, toxic = exp(self.together), [], 1.0, 0.0
        for value in odds:
            factor = exp(min(value, 50.0))
            clean, toxic = clean + toxic, factor * (clean + toxic * bonus)
            total = clean + toxic
            clean, toxic = clean / total, toxic / total
            ahead.append((clean, toxic))
        found, clean, toxic = [], 1.0, 1.0
        for value, (a, b) in zip(reversed(odds), reversed(ahead), strict=True):
            found.append(b * toxic / (a * clean + b * toxic))
            factor = exp(min(value, 50.0)) * toxic
            clean, toxic = clean + factor, clean + factor * bonus
            total = clean + toxic
            clean, toxic = clean / total, toxic / total
        return found[::-1]

    def tag(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and probability of every word that is not clean for certain."""
        suspects = {w for w in set(WORDS.findall(text.lower())) if (w + "$")[:3] in self.openings}
        if all(self.odds(w) <= QUIET for w in suspects):
            return []
        tagged: list[tuple[int, int, float]] = []
        places: list[tuple[int, int]] = []
        odds: list[float] = []
        for word in WORDS.finditer(text):
            value = self.odds(word[0].lower())
            if value > QUIET:
                places.append(word.span())
                odds.append(value)
            elif odds:
                tagged += [(*at, p) for at, p in zip(places, self.marginals(odds), strict=True)]
                places, odds = [], []
        return tagged + [(*at, p) for at, p in zip(places, self.marginals(odds), strict=True)]

    def score(self, tagged: list[tuple[int, int, float]], length: int) -> float:
        """Probability that a document of so many characters with these words is toxic."""
        level = sum(s * e for s, e in zip(self.scale, evidence(tagged, length), strict=True))
        return 1 / (1 + exp(-max(-500.0, min(500.0, level))))


def evidence(tagged: list[tuple[int, int, float]], length: int) -> tuple[float, float, float]:
    """What a document's score rests on: the expected number of toxic words and its length.

    Long texts hold some doubtful words by chance, so the same number says less there.
    """
    expected = sum(p for *_, p in tagged)
    return 1.0, log(expected + 0.05), log(length + 100) - 7 if expected else 0.0


def typical_beginnings(texts: list[str], toxic: list[bool]) -> set[str]:
    """Beginnings that mark toxic documents; near copies of a text count once."""
    seen: set[int] = set()
    counts = {True: Counter(), False: Counter()}
    total = 0
    for text, label, shingles in zip(texts, toxic, shingle_sets([t.encode() for t in texts]), strict=True):
        ends = {int(shingles[0]), int(shingles[-1])} if len(shingles) else {0}
        if seen.isdisjoint(ends):
            total += label
            counts[label].update({b for w in set(WORDS.findall(text.lower())) for b in beginnings(w)})
        seen |= ends
    least = max(4, COMMON * total)
    return {b for b, n in counts[True].items() if n >= least and n >= TYPICAL * (n + counts[False][b])}


def _chain(odds: np.ndarray, together: float) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of all words, and of all pairs of neighbours being toxic; one window per row."""
    rows, length = odds.shape
    factor, bonus = np.exp(np.clip(odds, -50, 50)), np.exp(together)
    ahead = np.empty((length, 2, rows))
    back = np.empty((length, 2, rows))
    clean, toxic = np.ones(rows), np.zeros(rows)
    for i in range(length):
        clean, toxic = clean + toxic, factor[:, i] * (clean + toxic * bonus)
        ahead[i] = np.stack([clean, toxic]) / (clean + toxic)
        clean, toxic = ahead[i]
    back[-1] = 1
    for i in range(length - 1, 0, -1):
        clean, toxic = back[i, 0], back[i, 1] * factor[:, i]
        back[i - 1] = np.stack([clean + toxic, clean + toxic * bonus])
        back[i - 1] /= back[i - 1].sum(axis=0)
    both = ahead * back
    single = both[:, 1] / both.sum(axis=1)
    pair = ahead[:-1, 1] * bonus * factor[:, 1:].T * back[1:, 1]
    rest = ahead[:-1].sum(axis=1) * back[1:, 0] + ahead[:-1, 0] * factor[:, 1:].T * back[1:, 1]
    return single.T, (pair / (pair + rest)).T


def fit_chain(texts: list[str], toxic: list[bool]) -> Tagger:
    """Fit the field by gradient ascent on windows of labelled words."""
    typical = typical_beginnings(texts, toxic)
    rng = np.random.default_rng(11)
    windows, labels = [], []
    for text, label in zip(texts, toxic, strict=True):
        words = WORDS.findall(text.lower())
        words += [""] * (-len(words) % WINDOW)
        for at in range(0, len(words), WINDOW):
            window = words[at : at + WINDOW]
            tags = [label and not typical.isdisjoint(beginnings(w)) for w in window]
            # Windows without toxic words are many and alike; a tenth of them is enough.
            if any(tags) or rng.random() < 0.1:
                windows.append(window)
                labels.append(tags)
    places: dict[str, int] = {}
    ids = np.zeros((len(windows), WINDOW, 6), dtype=np.int64)
    for i, window in enumerate(windows):
        for j, word in enumerate(window):
            for k, part in enumerate(beginnings(word) if word else ()):
                ids[i, j, k] = places.setdefault(part, len(places) + 1)
    truth = np.array(labels, dtype=float).reshape(-1, WINDOW)
    weights, bias, together = np.zeros(len(places) + 1), -4.0, 0.0
    speed = np.full(len(places) + 1, 1e-2), 1e-2, 1e-2
    for _ in range(ROUNDS if len(windows) else 0):
        single, pair = _chain(weights[ids].sum(axis=2) + bias, together)
        miss = truth - single
        slopes = (
            np.bincount(ids.ravel(), np.repeat(miss.ravel(), ids.shape[2]), len(weights)) - PENALTY * weights,
            miss.sum(),
            (truth[:, 1:] * truth[:, :-1] - pair).sum() - together,
        )
        slopes[0][0] = 0
        speed = tuple(s + g * g for s, g in zip(speed, slopes, strict=True))
        weights, bias, together = (
            value + 0.5 * g / np.sqrt(s) for value, g, s in zip((weights, bias, together), slopes, speed, strict=True)
        )
    used = {part: float(weights[i]) for part, i in places.items() if abs(weights[i]) > 1e-3}
    return Tagger(used, float(bias), float(together))


def fit_tagger(texts: list[str], toxic: list[bool]) -> Tagger:
    """Fit the field on three quarters of the documents and the document score on the others.

    Without documents of both kinds, every score is the share of toxic ones.
    """
    share = (sum(toxic) + 1e-9) / (len(toxic) + 1)
    if not any(toxic) or all(toxic):
        return Tagger({}, 2 * QUIET, 0.0, (log(share / (1 - share)), 0.0, 0.0))
    part = np.arange(len(texts)) % 4 < 3
    pick = lambda values, which: [v for v, w in zip(values, which, strict=True) if w]
    tagger = fit_chain(pick(texts, part), pick(toxic, part))
    design = np.array([evidence(tagger.tag(t), len(t)) for t in pick(texts, ~part)])
    y = np.array(pick(toxic, ~part), dtype=float)
    start = np.array([0.0, 1.0, 0.0])
    scale = start
    for _ in range(50):  # Newton steps for a logistic regression held near these values
        p = 1 / (1 + np.exp(-np.clip(design @ scale, -30, 30)))
        slope = design.T @ (y - p) - 0.1 * (scale - start)
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + 0.1 * np.eye(3), slope)
        scale = scale + step / max(1.0, np.abs(step).max())
    tagger.scale = tuple(scale.tolist())
    return tagger


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Documents that no model learns from: a quarter of all, chosen by id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Tagger:
    """Fit a tagger on the labelled documents that are not held out.

    Rows with a null label, id or text are left out.  One task fits the bounded
    sample, so no texts reach the driver and a lost executor only repeats it.
    """
    ship_package(docs.sparkSession)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "toxic")), strict=True)]
        rows.sort(key=lambda r: (r[0] * 2654435761 % 2**32, r[1]))
        tagger = fit_tagger([text for _, text, _ in rows], [toxic == 1 for *_, toxic in rows])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tagger)], pa.binary())], ["tagger"])

    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out())
    sample = usable.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(SAMPLE_DOCS)
    texts = docs.select("doc_id", "text").where(F.char_length("text") <= SAMPLE_CHARS)
    # The limit above bounds the rows that are broadcast and those of the task.
    rows = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic").limit(2 * SAMPLE_DOCS)
    fitted = rows.coalesce(1).mapInArrow(fit, "tagger binary").first()
    return pickle.loads(fitted[0]) if fitted else fit_tagger([], [])


def score_toxicity(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``toxicity`` from 0 to 1 and ``toxic_spans`` to every document.

    Spans list the words that are more likely toxic than not, with their code
    point offsets.  Null and empty texts are scored as texts without toxic
    words.  All rows and columns are kept; columns of the two names are replaced.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(tagger)
    kept = docs.drop("toxicity", "toxic_spans")
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])
    schema = kept.withColumn("toxicity", F.lit(0.0)).withColumn(
        "toxic_spans", F.array().cast("array<struct<start:int,end:int,probability:double>>")
    ).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = model.value
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.schema.get_field_index("text")).to_pylist()]
            tags = [tagger.tag(t) for t in texts]
            scores = [tagger.score(tag, len(text)) for tag, text in zip(tags, texts, strict=True)]
            spans = [[dict(zip(("start", "end", "probability"), t, strict=True)) for t in own if t[2] > 0.5] for own in tags]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))],
                [*batch.schema.names, "toxicity", "toxic_spans"],
            )

    return kept.mapInArrow(run, schema)


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, with the prediction at a fixed threshold.

    ``held_out`` marks the documents whose labels were never learned from, to
    measure the scores on.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tagger = learn_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, tagger).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
        "toxic_spans",
    )
