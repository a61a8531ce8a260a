"""Removal of lines that many documents share (menus, licences, disclaimers).

Lines are compared by key: white space stripped at both ends, A-Z lower-cased.
Counting sends one row per distinct line of a thousand texts. The lines found in
enough documents then form an index of shards, each a minimal perfect hash
over its lines with an array of fingerprints and one of document counts.
Documents look their lines up in these arrays, so texts are never shuffled or
joined. A line that is not in the index meets a foreign fingerprint there and
stays.

Shards are sent to the tasks in groups of a bounded size, with one pass over
the documents for each group. Usually there is one.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.llm.shingles import slices
from clvforge.session import written

BLANK = b" \t\n\v\f\r"
SHARD_LINES = 250_000
# Index bytes sent to the tasks at once (about 17 bytes a line).
PASS_BYTES = 64 << 20


def line_key(line: bytes) -> bytes:
    return line.strip(BLANK).lower()  # bytes.lower() changes A-Z alone


def hashes(keys: list[bytes]) -> np.ndarray:
    """128-bit hashes as rows of two longs."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), dtype="<i8").reshape(-1, 2)


def shard_of(hashed: np.ndarray, shards: int) -> np.ndarray:
    return np.mod(hashed[:, 1], shards)  # like Spark's pmod


class PerfectHash:
    """Minimal perfect hash of distinct 128-bit keys: each key gets its own
    slot from 0 to n - 1.

    Every level is a bit array in which a key owns its bit if no other key
    falls on it; the others go on to the next level. A key's slot is the number
    of set bits before its own."""

    def __init__(self, levels: list[tuple[int, np.ndarray]]):
        self.levels, start = [], 0
        for size, bits in levels:
            ones = np.bitwise_count(bits)
            self.levels.append((size, bits, start + np.cumsum(ones, dtype="int64") - ones))
            start += int(ones.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[tuple[int, np.ndarray]] = []
        while len(keys):
            size = 2 * len(keys) + 64
            at = cls._at(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append((size, np.packbits(alone, bitorder="little")))
            keys = keys[~alone[at]]
        return cls(levels)

    @staticmethod
    def _at(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x, y = keys.view("u8").T
        x = (x + y * np.uint64(2 * level + 1)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(29))) % np.uint64(size)).astype("int64")

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot. A key that was not built in gets -1 or any slot."""
        found = np.full(len(keys), -1, dtype="int64")
        left = np.arange(len(keys))
        for level, (size, bits, before) in enumerate(self.levels):
            at = self._at(keys[left], level, size)
            byte, bit = bits[at >> 3], (at & 7).astype("uint8")
            hit = (byte >> bit) & 1 == 1
            below = np.bitwise_count(byte & ((np.uint8(1) << bit) - np.uint8(1)))
            found[left[hit]] = before[at[hit] >> 3] + below[hit]
            left = left[~hit]
        return found


class LineIndex:
    """Shards of frequent lines: a perfect hash, fingerprints and counts each."""

    def __init__(self, shards: int, rows: list):
        self.shards = shards
        self.parts = {r["shard"]: (PerfectHash([(n, np.frombuffer(b, "uint8")) for n, b in zip(r["sizes"], r["bits"])]),
                                   np.frombuffer(r["fingerprints"], "<i8"), np.frombuffer(r["counts"], "<i8"))
                      for r in rows}

    def counts(self, hashed: np.ndarray) -> np.ndarray:
        """Documents with each line, 0 for lines that are not in these shards."""
        out = np.zeros(len(hashed), dtype="int64")
        shard = shard_of(hashed, self.shards)
        for number, (slots, fingerprints, counts) in self.parts.items():
            own = np.flatnonzero(shard == number)
            at = slots.slots(hashed[own])
            known = at >= 0
            known[known] = fingerprints[at[known]] == hashed[own[known], 1]
            out[own[known]] = counts[at[known]]
        return out


def frequent_lines(docs: DataFrame, min_docs: int, min_chars: int, text_col: str = "text") -> DataFrame:
    """``(h1, h2, docs)``: hashed keys of at least ``min_chars`` code points
    that at least ``min_docs`` documents hold."""

    def count(batches):
        for batch in slices(batches):
            seen: Counter[bytes] = Counter()
            for text in batch.column(0).to_pylist():
                seen.update({line_key(line) for line in (text or b"").split(b"\n")})
            keys = [k for k in seen if len(k) >= min_chars and (min_chars < 2 or len(k.decode()) >= min_chars)]
            h = hashes(keys)
            yield pa.RecordBatch.from_arrays([pa.array(h[:, 0]), pa.array(h[:, 1]),
                                              pa.array([seen[k] for k in keys], pa.int64())], names=["h1", "h2", "docs"])

    return (docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "h1 long, h2 long, docs long")
            .groupBy("h1", "h2").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs))


def build_shards(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard of ``frequent_lines`` with its arrays."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows[["h1", "h2"]].to_numpy("int64", copy=True)
        index = PerfectHash.build(keys)
        at = index.slots(keys)
        fingerprints, counts = np.empty((2, len(keys)), "<i8")
        fingerprints[at], counts[at] = keys[:, 1], rows["docs"]
        return pd.DataFrame([{"shard": rows["shard"].iloc[0], "sizes": [n for n, *_ in index.levels],
                              "bits": [b.tobytes() for _, b, _ in index.levels],
                              "fingerprints": fingerprints.tobytes(), "counts": counts.tobytes()}])

    return (lines.withColumn("shard", F.pmod("h2", F.lit(shards)).cast("int")).groupBy("shard")
            .applyInPandas(build, "shard int, sizes array<long>, bits array<binary>, fingerprints binary, counts binary"))


def _drop_pass(docs: DataFrame, shards: int, rows: list, min_chars: int) -> DataFrame:
    """``docs`` without the lines of the given shards, counted in ``n_dropped``."""
    sent = docs.sparkSession.sparkContext.broadcast(rows)

    def drop(batches):
        index = LineIndex(shards, sent.value)
        for batch in slices(batches):
            texts = [(t or b"").split(b"\n") for t in batch.column("text").to_pylist()]
            keys = [line_key(line) for lines in texts for line in lines]
            long = np.fromiter((len(k) >= min_chars and (min_chars < 2 or len(k.decode()) >= min_chars)
                                for k in keys), bool, len(keys))
            gone = (index.counts(hashes(keys)) > 0) & long
            dropped, kept, at = [], [], 0
            for lines in texts:
                own = gone[at:at + len(lines)]
                at += len(lines)
                dropped.append(int(own.sum()))
                kept.append(b"\n".join([x for x, g in zip(lines, own) if not g] if dropped[-1] else lines))
            n = pc.add(batch.column("n_dropped"), pa.array(dropped, pa.int64()))
            yield (batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(kept, pa.binary()))
                   .set_column(batch.schema.get_field_index("n_dropped"), "n_dropped", n))

    return docs.mapInArrow(drop, docs.schema)


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                        id_col: str = "doc_id", text_col: str = "text", counted: DataFrame | None = None) -> DataFrame:
    """``(id, n_lines, n_dropped, text)``: every document without the lines
    whose key has at least ``min_chars`` code points and occurs in at least
    ``min_docs`` documents.

    A null or empty text is one empty line. Each row counts as a document, also
    one with a null or repeated id. A document of which nothing is left keeps
    its row, with an empty text. Lines are counted in the documents of
    ``counted``, if given."""
    lines = written(frequent_lines(docs if counted is None else counted, min_docs, min_chars, text_col), "frequent-lines")
    found = lines.count()
    shards = max(1, -(-found // SHARD_LINES))
    index = written(build_shards(lines, shards), "line-shards") if found else None
    text = F.coalesce(F.col(text_col), F.lit(""))
    out = docs.select(F.col(id_col).alias("id"), (F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1)
                      .cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped"),
                      text.cast("binary").alias("text"))
    step = max(1, PASS_BYTES // (17 * SHARD_LINES))
    for first in range(0, shards if found else 0, step):
        if first:
            out = written(out, "line-pass")  # so that only one group is in memory at a time
        rows = index.where(F.col("shard").between(first, first + step - 1)).collect()
        out = _drop_pass(out, shards, rows, min_chars)
    return out.select(F.col("id").alias(id_col), "n_lines", "n_dropped", F.col("text").cast("string").alias("text"))
