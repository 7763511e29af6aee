"""Byte-level BPE encoding by a depth-first walk over a trie of words.

For a byte-pair vocabulary, the encoding of a word is settled by the last token
of each of its prefixes: the last token of a prefix is the longest vocabulary
entry ending there that stands unmerged beside the last token before it.
Words are visited in sorted order, which is the depth-first order of their
trie, so the states of a prefix that several words share are computed once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.session import ship_package

#: How byte-level vocabularies of this family split text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: The same for texts without the characters that ``ODD`` lists, for which the
#: standard library's classes agree with the ones above and search faster.
PLAIN_WORDS = re.compile(r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
ODD = re.compile(
    "[\x1c-\x1f"
    + "".join(c for c in map(chr, range(0x250)) if c.isalnum() and not regex.match(r"\p{L}|\p{Nd}", c))
    + "\u0250-\U0010ffff]"
)

NEVER = 1 << 60

#: Words whose encodings a worker remembers; beyond that it forgets those that it
#: has met in a single piece of text.
REMEMBERED = 250_000

#: Characters of text encoded between two visits to the trie.
PIECE = 1 << 20


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves; the others follow from
    code point 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ByteBpe:
    """A vocabulary with its merge order, read from a tokenizer file's JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        to_byte = printable_bytes()
        as_bytes = {t: bytes(to_byte[c] for c in t) for t in spec["model"]["vocab"]}
        self.ids = {as_bytes[t]: i for t, i in spec["model"]["vocab"].items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merges = {
            (spec["model"]["vocab"][a], spec["model"]["vocab"][b]): (rank, self.ids[as_bytes[a] + as_bytes[b]])
            for rank, (a, b) in enumerate(pairs)
        }
        self.parts: dict[int, tuple[int, int, int]] = {}
        for (a, b), (rank, joined) in self.merges.items():
            self.parts.setdefault(joined, (rank, a, b))
        self.bytes = {i: t for t, i in self.ids.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes |= {i: t.encode() for t, i in self.special.items()}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.beginnings = {t[:i] for t in self.ids for i in range(len(t) + 1)}
        self.states: list[bytes] = [b""]
        self.numbers: dict[bytes, int] = {b"": 0}
        self.ends: list[list[tuple[int, int]]] = [[]]
        self.steps: dict[int, int] = {}
        self.edges: dict[int, tuple[list[tuple[int, int]], list[tuple[int, int]]]] = {}
        self.beside: dict[tuple[int, int], bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.again: set[str] = set()

    def rims(self, token: int) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
        """The token itself and its parts along its left and its right edge.

        Each comes with the rank of the merge that uses it up, or infinity.
        """
        known = self.edges.get(token)
        if known is None:
            known = ([(token, NEVER)], [(token, NEVER)])
            if token in self.parts:
                rank, left, right = self.parts[token]
                for side, (part, edge) in enumerate(((left, 0), (right, 1))):
                    inner = self.rims(part)[edge]
                    known[side].extend([(part, rank), *inner[1:]])
            self.edges[token] = known
        return known

    def crossed(self, left: int, right: int) -> bool:
        """Whether some merge joins the two tokens' texts before both are complete.

        Of equal pairs the leftmost merges first, so on a tie the left token's
        own merge comes first and the right token's own merge too late.
        """
        return any(
            merge[0] < until_a and merge[0] <= until_b
            for a, until_a in self.rims(left)[1]
            for b, until_b in self.rims(right)[0]
            if (merge := self.merges.get((a, b)))
        )

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are the encoding of their joint text."""
        known = self.beside.get((left, right))
        if known is None:
            known = self.beside[left, right] = not self.crossed(left, right)
        return known

    def step(self, state: int, byte: int) -> int:
        """The state after one more byte.

        A state is the longest end of the text so far that begins a vocabulary
        entry; ``ends`` has the entries that end there, the longest first.
        """
        tail = self.states[state] + bytes([byte])
        while tail not in self.beginnings:
            tail = tail[1:]
        if tail not in self.numbers:
            self.numbers[tail] = len(self.states)
            self.states.append(tail)
            self.ends.append([(len(tail) - i, self.ids[tail[i:]]) for i in range(len(tail)) if tail[i:] in self.ids])
        self.steps[state << 8 | byte] = self.numbers[tail]
        return self.numbers[tail]

    def learn(self, words: set[str]) -> None:
        """Encode distinct words by one walk over their trie.

        ``last`` holds the last token of every prefix of the word: the longest
        entry ending there that stays apart from the last token before it.
        """
        before, last, states = b"", [0], [0]
        steps, ends, beside, sizes = self.steps.get, self.ends, self.beside.get, self.bytes
        for word, text in sorted((w.encode(), w) for w in words):
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], states[shared + 1 :]
            state = states[shared]
            for end in range(shared + 1, len(word) + 1):
                byte = word[end - 1]
                state = steps(state << 8 | byte) or self.step(state, byte)
                states.append(state)
                for length, token in ends[state]:
                    left = last[end - length]
                    if length == end or (beside((left, token)) or self.stay_apart(left, token)):
                        last.append(token)
                        break
                else:
                    raise ValueError(f"no encoding ends at byte {end}")
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end -= len(sizes[last[end]])
            self.known[text] = tuple(reversed(tokens))
            before = word

    def words(self, text: str) -> list[str]:
        words = (WORDS if ODD.search(text) else PLAIN_WORDS).findall
        if not any(map(text.__contains__, self.special)):
            return words(text)
        return [w for part in self.split.split(text) for w in ([part] if part in self.special else words(part))]

    def encode(self, texts: list[str | None]) -> Iterator[list[int]]:
        """Token ids of each text; a null text has none."""
        held: list[list[str]] = []
        size = 0
        for i, text in enumerate(texts):
            held.append(self.words(text or ""))
            size += len(text or "")
            if size >= PIECE or i == len(texts) - 1:
                if len(self.known) >= REMEMBERED:
                    self.known = {w: self.known[w] for w in self.again}
                    self.again.clear()
                self.known |= {t: (i,) for t, i in self.special.items()}
                found = set().union(*held)
                new = found.difference(self.known)
                self.again |= found - new
                self.learn(new)
                for words in held:
                    yield list(chain.from_iterable(map(self.known.__getitem__, words)))
                held, size = [], 0

    def decode(self, tokens: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> ByteBpe:
    """One vocabulary per worker process, kept from task to task."""
    return ByteBpe(definition)


def read_definition(tokenizer_file: str) -> str:
    """Text of a tokenizer file, from a local path or any store PyArrow reads."""
    if "://" not in tokenizer_file:
        with open(tokenizer_file, encoding="utf-8") as file:
            return file.read()
    store, path = pyarrow.fs.FileSystem.from_uri(tokenizer_file)
    with store.open_input_stream(path) as file:
        return file.read().decode()


def token_lists(encoded: Iterator[list[int]]) -> pa.Array:
    """Token ids as an Arrow column, without keeping a Python list per text."""
    values, ends = array("i"), [0]
    for tokens in encoded:
        values.extend(tokens)
        ends.append(len(values))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(values, dtype=np.int32)))


def _with_columns(df: DataFrame, source: str, kinds: dict[str, str], apply: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with new columns, of the given types, computed from ``source`` in Arrow batches."""
    kept = df.drop(*(name for name in kinds if name != source))
    result = kept.withColumns({name: F.lit(None).cast(kind) for name, kind in kinds.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns |= dict(zip(kinds, apply(columns[source]), strict=True))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return kept.mapInArrow(run, result.schema)


def _decoded(bpe: ByteBpe, tokens: pa.ListArray) -> pa.Array:
    return pa.array((bpe.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in tokens), pa.string())


def encode_texts(
    df: DataFrame, tokenizer_file: str, text: str = "text", tokens: str = "token_ids", decoded: str | None = None
) -> DataFrame:
    """Add the token ids of every whole text as an array column.

    Null and empty texts get an empty array.  Special tokens written out in a
    text are encoded as such.  With ``decoded``, a column of that name holds the
    text that the tokens stand for.  Existing columns of the new names are
    replaced; all other columns are kept.
    """
    ship_package(df.sparkSession)
    held = df.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def encode(texts: pa.Array) -> list[pa.Array]:
        bpe = vocabulary(held.value)
        ids = token_lists(bpe.encode(texts.to_pylist()))
        return [ids, _decoded(bpe, ids)] if decoded else [ids]

    return _with_columns(df, text, {tokens: "array<int>"} | ({decoded: "string"} if decoded else {}), encode)


def decode_tokens(df: DataFrame, tokenizer_file: str, tokens: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for; null ids decode to an empty text."""
    ship_package(df.sparkSession)
    held = df.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    return _with_columns(df, tokens, {text: "string"}, lambda column: [_decoded(vocabulary(held.value), column)])


def token_digests(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document.

    The digests let two runs, or two tokenizer versions, be compared without
    keeping the tokens.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, tokenizer_file, decoded="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
