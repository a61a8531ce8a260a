"""Word shingles of whole texts as 64-bit hashes.

Words are hashed as polynomials over their bytes, all words of a stretch of
text at once: sums of ``value * base**position`` up to each end, less those up
to each start, moved back to position 0.
"""

from __future__ import annotations

import numpy as np
import xxhash

STRETCH = 1 << 16
BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
STEP = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int) -> np.ndarray:
    out = np.full(STRETCH, base, dtype="u8")
    out[0] = 1
    return np.multiply.accumulate(out)


BASE = 0xA0761D6478BD642D  # 5 modulo 8, so that its powers differ in many bits
POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 2**64))
VALUES = np.array([xxhash.xxh3_64_intdigest(bytes([b])) | 1 for b in range(256)], dtype="u8")


def word_hashes(text: bytes) -> np.ndarray:
    """A hash per word. Words are separated by ASCII white space and compared
    with A-Z lower-cased."""
    return placed_words(text)[0]


def placed_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, the first byte and the end of every word."""
    data = np.frombuffer(text.lower(), dtype="u1")  # for bytes, this is ASCII alone
    blank = np.concatenate([[True], BLANK[data], [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    out = np.empty(len(starts), dtype="u8")
    at = 0
    while at < len(starts):
        first = starts[at]
        stop = int(np.searchsorted(ends, first + STRETCH, side="right"))
        if stop == at:  # a word longer than a stretch
            out[at] = xxhash.xxh3_64_intdigest(data[first:ends[at]].tobytes())
            at += 1
            continue
        part = data[first:ends[stop - 1]]
        sums = np.empty(len(part) + 1, dtype="u8")
        sums[0] = 0
        np.cumsum(VALUES[part] * POWERS[:len(part)], out=sums[1:])
        begin = starts[at:stop] - first
        out[at:stop] = (sums[ends[at:stop] - first] - sums[begin]) * INVERSES[begin]
        at = stop
    return out, starts, ends


def slices(batches, rows: int = 1000):
    """Arrow batches in parts of few rows, to hold fewer sets at a time."""
    for batch in batches:
        yield from (batch.slice(i, rows) for i in range(0, max(len(batch), 1), rows))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_runs(each: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive words, from the words' hashes."""
    rows = max(len(each) - n + 1, 0)
    out = np.full(rows, n, dtype="u8")
    for i in range(n):
        out *= STEP
        out += each[i:i + rows]
    return mix(out)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` consecutive words.

    A text with fewer words gives its whole sequence as one shingle, a text
    without words none."""
    each = mix(word_hashes(text or b""))
    n = min(words, len(each))
    if not n:
        return each
    out = word_runs(each, n)
    out.sort()
    return out[np.concatenate([[True], out[1:] != out[:-1]])]
