"""Find personal data in whole texts with Spark SQL functions only.

Regular expressions propose spans.  Checksums confirm them: Luhn for card
numbers, mod-97 for bank accounts.  Words shortly before a span adjust its
score, which decides about the kinds whose form alone proves little.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_is(match: Column) -> Column:
    return F.lit(True)


def _octets(match: Column) -> Column:
    """Four parts of at most 255 each, leading zeros allowed."""
    return match.rlike(r"^0*(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.0*(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}$")


def _luhn(match: Column) -> Column:
    return F.call_function("luhn_check", F.regexp_replace(match, "[^0-9]", ""))


def _mod_97(match: Column) -> Column:
    """The bank account check: country and check digits moved to the end, letters as 10 to 35."""
    account = F.regexp_replace(match, " ", "")
    moved = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))

    def append(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: F.when(c == "", r).otherwise(append(r, c))) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` may only start where a run of its own characters starts, which
    keeps the search linear in the length of the text.
    """

    name: str
    pattern: str
    words: str
    confirm: Callable[[Column], Column] = _as_is
    score: float = 0.7
    sign: str = ""  # every match contains it


#: These are always reported, in this order where spans start together.
BASE_KINDS = (
    Kind(
        "email",
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        r"|\G[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "e-?mail|contact|write to",
        sign="@",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|address|host|server", _octets, sign="."),
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])",
        "card|visa|credit|payment",
        _luhn,
    ),
    Kind(
        "phone",
        r"\+[0-9](?:[\x20().-]*+[0-9]){9,14}(?![\x20().-]*+[0-9])",
        "phone|tel|call|mobile|fax",
        sign="+",
    ),
)

#: Reported when confirmed and at or above the least score.
MORE_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
        "iban|account|bank|konto",
        _mod_97,
    ),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "ssn|social security", score=0.3, sign="-"),
)

CONTEXT_CHARS, CONTEXT_WEIGHT, LEAST_SCORE = 40, 0.3, 0.5
BLOCK_SPANS = 128


def _steps(kind: Kind) -> str:
    """Matches one span together with all text since the span before it."""
    return rf"(?s)\G(.*?)({kind.pattern})"


def _pieces(text: Column, kind: Kind) -> Column:
    """The steps through a text; most texts hold no match and are only scanned."""
    pieces = F.regexp_extract_all(text, F.lit(_steps(kind)), F.lit(0))
    return F.when(text.contains(kind.sign) & text.rlike(kind.pattern), pieces).otherwise(F.array().cast("array<string>"))


def _spans(kind: Kind, order: int, steps: Column) -> Column:
    """Spans with code point offsets, from the pieces of text that end in a match.

    Every span copies those found before it, so the pieces are taken in blocks;
    each block goes on from where the last one ended.
    """
    step = "struct<start:int,kind_order:int,end:int,kind:string,score:double,confirmed:boolean>"

    def begin(at: Column) -> Column:
        return F.struct(at.alias("at"), F.array().cast(f"array<{step}>").alias("spans"))

    def advance(state: Column, piece: Column) -> Column:
        match = F.regexp_extract(piece, _steps(kind), 2)
        gap = F.regexp_extract(piece, _steps(kind), 1)
        end = state["at"] + F.char_length(piece)
        near = F.lower(F.right(gap, F.lit(CONTEXT_CHARS))).rlike(kind.words)
        span = F.struct(
            (end - F.char_length(match)).alias("start"),
            F.lit(order).alias("kind_order"),
            end.alias("end"),
            F.lit(kind.name).alias("kind"),
            (F.lit(kind.score) + F.when(near, CONTEXT_WEIGHT).otherwise(0.0)).alias("score"),
            kind.confirm(match).alias("confirmed"),
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span.cast(step))).alias("spans"))

    def next_block(done: Column, first: Column) -> Column:
        block = F.slice(steps, first, F.lit(BLOCK_SPANS))
        return F.concat(done, F.array(F.aggregate(block, begin(F.element_at(done, -1)["at"]), advance)))

    blocks = F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(BLOCK_SPANS)), F.array(begin(F.lit(0))), next_block
    )
    return F.filter(F.flatten(F.transform(blocks, lambda b: b["spans"])), lambda s: s["confirmed"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``base_spans`` and ``spans`` to each document, sorted by start.

    A span has its start and end (exclusive) in code points, its kind and its
    score.  Null, empty and clean texts have no spans.  Rows are independent of
    each other and all their columns are kept; columns of the two names are
    replaced.  Nothing is shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = [*BASE_KINDS, *MORE_KINDS]
    kept = [c for c in docs.columns if c not in ("base_spans", "spans")]
    steps = docs.select(*kept, *(_pieces(text, k).alias(f"__{k.name}") for k in kinds))
    found = steps.select(*kept, *(_spans(k, i, F.col(f"__{k.name}")).alias(f"__{k.name}") for i, k in enumerate(kinds)))
    base = F.concat(*(F.col(f"__{k.name}") for k in BASE_KINDS))
    more = F.concat(*(F.col(f"__{k.name}") for k in MORE_KINDS))
    return found.select(
        *kept,
        F.array_sort(base).alias("base_spans"),
        F.array_sort(F.concat(base, F.filter(more, lambda s: s["score"] >= LEAST_SCORE))).alias("spans"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, without repeating the data itself."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).drop("text")
    counts = [_count(k.name).alias(f"n_{k.name}") for k in BASE_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
