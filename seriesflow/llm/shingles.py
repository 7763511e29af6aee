"""Word shingles of whole texts as 64-bit hashes, computed with NumPy.

Words are maximal runs of bytes other than blank, tab and line breaks, with
ASCII letters lower-cased.  A text's shingles are its runs of ``k`` words; a
text with fewer words has one shingle, the whole sequence.  Equal shingles have
equal hashes everywhere, so tasks can compare texts that they never exchange.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text hashed at once; the working arrays take about 50 times that.
PIECE = 1 << 20

_rng = np.random.default_rng(20_240_229)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, PIECE + 4096), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 4 * PIECE:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word; ``data`` begins and ends with a blank."""
    blank = _BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2] + 1, edges[1::2]
    total = np.cumsum(_BYTE[data] * powers(_BASE, len(data)))
    return starts, mix((total[ends] - total[starts - 1]) * powers(_INVERSE, len(data))[starts])


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_words`` for a buffer of any length, in pieces cut at blanks."""
    if len(data) <= 2 * PIECE:
        return _words(data)
    starts, hashes, at = [], [], 0
    while at < len(data) - 1:
        end = at + PIECE
        while end < len(data) and not _BLANK[data[end]]:
            step = np.flatnonzero(_BLANK[data[end : end + PIECE]])
            end += int(step[0]) if len(step) else PIECE
        end = min(end, len(data) - 1)
        s, h = _words(data[at : end + 1])
        starts.append(s + at)
        hashes.append(h)
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def chunks(texts: list[bytes | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of rows that hold about one piece of text, with the first row's index."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or b"") + 1
        if size >= PIECE or i == len(texts) - 1:
            yield first, [t or b"" for t in texts[first : i + 1]]
            first, size = i + 1, 0


def shingle_sets(texts: list[bytes | None], k: int = 5) -> Iterator[np.ndarray]:
    """Per text, its distinct shingles in ascending order of their hashes."""
    for _, rows in chunks(texts):
        data = np.frombuffer(b"\n" + b"\n".join(rows) + b"\n", dtype=np.uint8)
        starts, words = word_hashes(data)
        bounds = np.cumsum([1, *(len(t) + 1 for t in rows)])
        cuts = np.searchsorted(starts, bounds)
        runs = np.zeros(max(0, len(words) - k + 1), dtype=np.uint64)
        for j in range(k if len(runs) else 0):
            runs += words[j : j + len(runs)] * _PLACE[j]
        runs = mix(runs)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if b - a >= k:
                found = np.sort(runs[a : b - k + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                whole = (words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64, keepdims=True)
                yield mix(whole + np.uint64(b - a))
            else:
                yield np.empty(0, dtype=np.uint64)
