"""Importance resampling: draw the documents that are most like a target text.

Words and short word runs are counted in a fixed number of buckets, once over
the documents and once over the target. A bucket's gain is the logarithm of how
much likelier the target is to use it, and a document's weight the sum of gains
over its runs. Gumbel noise, fixed by the document's id, turns the highest
scores into a draw without replacement in proportion to those weights.

The lowest score drawn is found without sorting all documents: tasks report the
median of their remaining keys, and the median of these, weighted by how many
keys stand behind each, always discards at least a quarter of what remains.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.operators.ordering import global_row_number
from clvforge.session import written

WORD_BYTE = np.zeros(256, dtype=bool)
WORD_BYTE[list(b"0123456789abcdefghijklmnopqrstuvwxyz") + list(range(128, 256))] = True
# Texts are handled together up to so many bytes; words up to LONG bytes side by side.
STRETCH, LONG = 1 << 20, 64
# Keys that the driver takes in to end the search.
LAST_KEYS = 10_000


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The checksum's byte table, and what up to LONG further zero bytes do to
    each byte of a checksum."""
    step = np.arange(256, dtype="u4")
    for _ in range(8):
        step = np.where(step & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (step >> 1)
    moved = np.empty((LONG + 1, 4, 256), dtype="u4")
    moved[0] = np.arange(256, dtype="u4") << np.array([[0], [8], [16], [24]], dtype="u4")
    for n in range(LONG):
        moved[n + 1] = step[moved[n] & 255] ^ (moved[n] >> 8)
    return step, moved


STEP, MOVED = _tables()


def word_sums(data: bytes, starts: np.ndarray, lengths: np.ndarray, before: bytes = b"") -> np.ndarray:
    """CRC-32 of ``before`` and each word, all words of a length together."""
    order = np.argsort(-lengths, kind="stable")
    sizes, at = lengths[order], starts[order]
    text = np.frombuffer(data, dtype="u1")
    state = np.full(len(order), zlib.crc32(before) ^ 0xFFFFFFFF, dtype="u4")
    long = int(np.searchsorted(-sizes, -LONG, side="left"))
    for i in range(int(sizes[long]) if long < len(sizes) else 0):
        n = int(np.searchsorted(-sizes, -i, side="left"))
        part = state[long:n]
        state[long:n] = STEP[(part ^ text[at[long:n] + i]) & 255] ^ (part >> 8)
    state ^= np.uint32(0xFFFFFFFF)
    for i in range(long):
        state[i] = zlib.crc32(data[at[i]:at[i] + sizes[i]], zlib.crc32(before))
    out = np.empty_like(state)
    out[order] = state
    return out


def joined(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of two texts one after the other, the second ``length`` long."""
    left = length.copy()
    while True:
        n = np.minimum(left, LONG)
        first = (MOVED[n, 0, first & 255] ^ MOVED[n, 1, (first >> 8) & 255]
                 ^ MOVED[n, 2, (first >> 16) & 255] ^ MOVED[n, 3, first >> 24])
        left -= n
        if not left.any():
            return first ^ second


def run_sums(texts: list[bytes], longest: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Words per text, and for runs of 1 to ``longest`` words, joined by a
    space, the checksum of each run and the text it is in."""
    data = b" ".join(texts).lower() + b" "  # for bytes, A-Z alone change
    inside = WORD_BYTE[np.frombuffer(data, dtype="u1")]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    ends = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(ends, starts, side="right")
    alone = word_sums(data, starts, lengths)
    spaced = word_sums(data, starts, lengths, b" ") if longest > 1 else alone
    sums, owners = [alone], [text]
    for n in range(1, longest):
        same = text[:-n] == text[n:] if len(text) > n else np.zeros(0, bool)
        sums.append(joined(sums[-1][:len(same)], spaced[n:], lengths[n:] + 1))
        owners.append(np.where(same, text[:len(same)], -1))
    return (np.bincount(text, minlength=len(texts)),
            [s[o >= 0] for s, o in zip(sums, owners)], [o[o >= 0] for o in owners])


def groups_of(texts: list[bytes | None]):
    """The texts, null as empty, in lists of about STRETCH bytes."""
    part, size = [], 0
    for text in texts:
        part.append(text or b"")
        size += len(part[-1])
        if size >= STRETCH:
            yield part
            part, size = [], 0
    if part:
        yield part


def bucket_counts(docs: DataFrame, buckets: int, longest: int, text_col: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(buckets, dtype="i8")
        for batch in batches:
            for texts in groups_of(batch.column(0).to_pylist()):
                for sums in run_sums(texts, longest)[1]:
                    total += np.bincount(sums % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    rows = (docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n")).collect())  # a row per bucket
    out = np.zeros(buckets, dtype="i8")
    for bucket, n in rows:
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-likelihood ratio, each bucket counted once more."""
    n = len(documents)
    ratio = ((target + 1).astype("f8") * (documents.sum() + n)) / ((documents + 1).astype("f8") * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype("i8")


def weigh(docs: DataFrame, gains: np.ndarray, longest: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, n_words, n_features, weight)`` of every document."""
    def score(batches):
        for batch in batches:
            words, runs, weights = [], [], []
            for texts in groups_of(batch.column(1).to_pylist()):
                n, sums, owners = run_sums(texts, longest)
                own = np.zeros(len(texts), dtype="i8")
                for s, o in zip(sums, owners):
                    upto = np.concatenate([[0], np.cumsum(gains[s % len(gains)])])
                    ends = np.cumsum(np.bincount(o, minlength=len(texts)))
                    own += np.diff(upto[ends], prepend=0)
                words.append(n)
                runs.append(sum(np.maximum(n - i, 0) for i in range(longest)))
                weights.append(own)
            cols = [pa.array(np.concatenate(c).astype("i8")) if c else pa.array([], pa.int64()) for c in (words, runs, weights)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *cols], names=["id", "n_words", "n_features", "weight"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(score, f"id {id_type}, n_words long, n_features long, weight long"))


def _middle(keys: np.ndarray) -> tuple[int, int, int]:
    """``(size, *median)`` of rows of two numbers."""
    if not len(keys):
        return 0, 0, 0
    return len(keys), *keys[np.lexsort(keys.T[::-1])[len(keys) // 2]].tolist()


def _before(keys: np.ndarray, pivot: tuple[int, int]) -> np.ndarray:
    return (keys[:, 0] < pivot[0]) | (keys[:, 0] == pivot[0]) & (keys[:, 1] < pivot[1])


def nth_key(keys: DataFrame, n: int) -> tuple[int, int]:
    """The ``n``-th smallest (from 1) of the rows ``(a, b)`` of two longs."""
    def split(pivot):
        def count(batches):
            own = np.concatenate([np.empty((0, 2), "i8"), *[np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns])
                                                            for b in batches]])
            low = _before(own, pivot) if pivot else np.ones(len(own), bool)
            same = (own == pivot).all(axis=1) if pivot else ~low
            row = [*_middle(own[low]), int(same.sum()), *_middle(own[~low & ~same])]
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in row], names=list("abcdefg"))
        return count

    pivot = None
    while True:
        # One row per task.
        found = np.array(keys.mapInArrow(split(pivot), ", ".join(f"{c} long" for c in "abcdefg")).collect(), dtype="i8")
        below, same = int(found[:, 0].sum()), int(found[:, 3].sum())
        if below < n <= below + same:
            return pivot
        key = F.struct(*keys.columns)
        at = pivot and F.struct(*[F.lit(v).cast("long").alias(c) for v, c in zip(pivot, keys.columns)])
        if n <= below:
            medians = found[:, :3]
            keys = keys if at is None else keys.where((F.col(keys.columns[0]) <= pivot[0]) & (key < at))
        else:
            medians, n = found[:, 4:], n - below - same
            keys = keys.where((F.col(keys.columns[0]) >= pivot[0]) & (key > at))
        if medians[:, 0].sum() <= LAST_KEYS:
            return tuple(sorted(map(tuple, keys.collect()))[n - 1])
        medians = medians[np.lexsort((medians[:, 2], medians[:, 1]))]
        half = np.searchsorted(np.cumsum(medians[:, 0]), medians[:, 0].sum() / 2)
        pivot = tuple(medians[half, 1:].tolist())


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
             buckets: int = 10_000, longest: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_features, weight, score, rank)`` of every document. ``rank``
    counts from 1 over the ``percent`` per cent of all documents with at least
    ``min_words`` words that are drawn, highest score first, and is null for
    the others.

    A null text has no words, and weight 0. Ties go to the smaller id. Rows
    that share an id share their noise; if the last place falls on equal rows,
    as many as fit are drawn. A null id comes before all others."""
    gains = bucket_gains(bucket_counts(docs, buckets, longest, text_col), bucket_counts(target, buckets, longest, text_col))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    noise = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(noise)))
    scored = written(weigh(docs, gains, longest, id_col, text_col).withColumn("score", score), "resampling-scores")
    able = F.col("n_words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    place = F.coalesce(F.col("id").cast("long"), F.lit(-2**63))
    shown = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if not drawn:
        return scored.select(*shown, unranked)
    last, at = nth_key(scored.where(able).select((-F.col("score")).alias("a"), place.alias("b")), drawn)
    wins = able & ((F.col("score") > -last) | (F.col("score") == -last) & (place <= at))
    ranked = global_row_number(scored.where(wins), [F.col("score").desc(), place.asc()], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked.select(*shown, rank).unionByName(scored.where(~wins).select(*shown, unranked))
