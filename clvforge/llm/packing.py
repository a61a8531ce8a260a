"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; everything else stays whole. Which
lengths share a sequence is worked out on the table of piece counts by length,
which has at most ``capacity`` rows however large the corpus is:

1. Pieces above a third of the capacity fit at most twice into a sequence.
   Going down from the longest, each is paired with the longest one that
   still fits beside it, which needs the fewest sequences for such pieces.
2. Shorter pieces, longest first, go into the sequence with the smallest gap
   that takes them, and into new sequences when no gap does.

Sequences with the same gap are handled together as ranges of sequence
numbers, so the plan is a short list of runs: "pieces of length s with these
ranks go to these sequences at this offset". Every piece finds its run by its
length and its rank among the pieces of that length.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clvforge.session import written

# The split pattern of byte-level BPE vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces of one length are ranked in so many groups side by side.
RANK_GROUPS = 4096


class ByteBpe:
    """Ids of a byte-level BPE tokenizer file.

    When the file's merges are in id order, as usual, ``tiktoken`` gives the
    same ids several times faster. Other files, and texts that hold one of the
    file's added tokens, go through ``tokenizers`` itself."""

    def __init__(self, definition: str):
        self.full = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.fast = self._ranks(spec)

    @staticmethod
    def _ranks(spec: dict) -> tiktoken.Encoding | None:
        model, pre = spec["model"], spec["pre_tokenizer"] or {}
        plain = (model["type"] == "BPE" and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
                 and not pre.get("add_prefix_space") and not spec["normalizer"] and not model.get("dropout")
                 and not model.get("ignore_merges"))
        if not plain:
            return None
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        chars = {chr(b): b for b in shown}
        chars |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
        added = {t["content"] for t in spec["added_tokens"]}
        vocab = {k: i for k, i in model["vocab"].items() if k not in added}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made = [vocab["".join(m)] for m in merges]
        if made != sorted(made) or len(made) + 256 != len(vocab) or (made and min(made) < 256):
            return None
        ranks = {bytes(chars[c] for c in k): i for k, i in vocab.items()}
        return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        if self.fast is None or any(a in text for a in self.added):
            return self.full.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: all as long as a sequence,
    but for the first, which takes the remainder."""
    first = length % capacity or capacity
    starts = [0, *range(first, length, capacity)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], length])]


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int,
                 id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """``(id, piece, start, length, ids_crc32[, token_ids])`` of every document,
    ``end_id`` closing it. A null text counts as empty."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["id", "piece", "start", "length", "ids_crc32"] + ["token_ids"] * keep_ids

    def encode(batches):
        bpe = ByteBpe(definition)
        for batch in batches:
            rows, kept = [], []
            for at, text in enumerate(batch.column(1).to_pylist()):
                ids = np.array(bpe.ids(text or "") + [end_id], dtype="<u4")
                for i, (start, length) in enumerate(cut(len(ids), capacity)):
                    part = ids[start:start + length]
                    rows.append((at, i, start, length, zlib.crc32(part.tobytes())))
                    if keep_ids:
                        kept.append(part.astype("int32"))
            at, *cols = (pa.array(c, pa.int64()) for c in (np.array(rows, dtype="int64").reshape(-1, 5).T))
            arrays = [batch.column(0).take(at), cols[0].cast(pa.int32()), *cols[1:]]
            if keep_ids:
                arrays.append(pa.array(kept, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    schema = f"id {id_type}, piece int, start long, length long, ids_crc32 long" + ", token_ids array<int>" * keep_ids
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)


def plan_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, given how many there are.

    Rows ``(length, first rank, first sequence, pieces per sequence, offset)``:
    the pieces from that rank on fill consecutive sequences, so many in each,
    one after the other from the offset on."""
    left = {s: n for s, n in counts.items() if n}
    rank = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, sequences), sorted
    sequences = 0

    def place(size: int, first: int, each: int, offset: int, n: int) -> None:
        runs.append((size, rank[size], first, each, offset))
        rank[size] += n
        left[size] -= n

    large = sorted(s for s in left if 3 * s > capacity)
    for size in reversed(large):
        while left[size]:
            partner = next((p for p in reversed(large) if p + size <= capacity and left[p] > (p == size)), None)
            if partner is None:
                n, gap = left[size], capacity - size
                place(size, sequences, 1, 0, n)
            elif partner == size:
                n, gap = left[size] // 2, capacity - 2 * size
                place(size, sequences, 2, 0, 2 * n)
            else:
                n, gap = min(left[size], left[partner]), capacity - size - partner
                place(size, sequences, 1, 0, n)
                place(partner, sequences, 1, size, n)
            if gap:
                insort(gaps, (gap, sequences, n))
            sequences += n
    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        while left[size]:
            at = bisect_left(gaps, (size,))
            if at < len(gaps):
                gap, first, n = gaps.pop(at)
            else:
                each = capacity // size
                gap, first, n = capacity, sequences, max(1, left[size] // each)
                sequences += n
            each = min(gap // size, left[size])
            used = min(n, left[size] // each)
            place(size, first, each, capacity - gap, each * used)
            if gap > each * size:
                insort(gaps, (gap - each * size, first, used))
            if n > used:
                insort(gaps, (gap, first + used, n - used))
    return np.array(runs, dtype="int64").reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (``id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and
    more) with the ``sequence_id`` and ``offset`` of each one's place.

    Sequences are filled from offset 0 without gaps. Rows that are equal in
    every column take each other's places freely."""
    group = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(RANK_GROUPS)).cast("int")
    pieces = pieces.withColumn("rank_group", group)
    sizes = pieces.groupBy("length", "rank_group").agg(F.count("*").alias("n"))
    before = (Window.partitionBy("length").orderBy("rank_group")
              .rowsBetween(Window.unboundedPreceding, -1))
    sizes = written(sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = plan_runs(counts, capacity)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    lengths = runs[:, 0]
    spans = {s: (int(a), int(b)) for s, a, b in zip(
        np.unique(lengths).tolist(), np.searchsorted(lengths, np.unique(lengths)),
        np.searchsorted(lengths, np.unique(lengths), side="right"))}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, ranks = length.to_numpy(), rank.to_numpy()
        row = np.empty(len(size), dtype="int64")
        for s in np.unique(size):
            own, (a, b) = size == s, spans[int(s)]
            row[own] = a + np.searchsorted(runs[a:b, 1], ranks[own], side="right") - 1
        _, first_rank, first, each, offset = runs[row].T
        nth = ranks - first_rank
        return pd.DataFrame({"sequence_id": first + nth // each, "offset": offset + nth % each * size})

    within = Window.partitionBy("length", "rank_group").orderBy("id", "piece", "ids_crc32")
    kept = [c for c in pieces.columns if c != "rank_group"]
    return (pieces.withColumn("nth", F.row_number().over(within) - 1)
            .join(sizes.select("length", "rank_group", "before"), ["length", "rank_group"])
            .withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select(*kept, "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of every document with its place in a sequence of at
    most ``capacity`` tokens: ``(id, piece, start, length, ids_crc32,
    sequence_id, offset)``.

    Null and empty texts are documents of the end token alone. Null ids and
    repeated rows are packed like any other; an empty table gives no rows."""
    pieces = written(token_pieces(docs, tokenizer_path, end_id, capacity, id_col, text_col), "token-pieces")
    return pack(pieces, capacity).withColumnRenamed("id", id_col)


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, token_ids)``: the packed sequences themselves, from
    pieces made with ``keep_ids``. A sequence is at most ``capacity`` long, so
    each group is small."""
    part = F.struct("offset", "token_ids")
    return (packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
            .select("sequence_id", F.flatten("parts.token_ids").alias("token_ids")))
