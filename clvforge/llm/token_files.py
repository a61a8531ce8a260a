"""Token ids of a corpus as binary files for training.

A file holds consecutive documents (ascending by id): their token ids in one
array, 2 bytes each where the vocabulary allows it, and the places where
documents end. Those places and the document ids only ever grow, so both are
Elias-Fano encoded: 2 bits and the low bits a document instead of 64, from
which any entry is still read on its own (``EliasFano.select``).

Layout: MAGIC, then 24 digits with the number of ids in all files before this
one, then as little-endian 64-bit integers the bytes per id, the number of ids,
the number of documents without an id (they come first) and the lowest document
id, then the encoded document ids and ends, the ids, and a line break. Files can
be used one by one (``TokenFile``) or read back as rows.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clvforge.session import written

MAGIC = "TOKENIDS"
START = slice(8, 32)
HEADER = slice(32, 64)
BLOCK = 64  # bytes of upper bits per stored rank
FILE_IDS = 1 << 24
# Ids per Arrow batch when files are read back, and characters encoded together.
BATCH_IDS = 1 << 20
PART_CHARS = 1 << 20
# Kinds of characters, of which those up to CHARACTERS are told apart.
SPACE, LETTER, DIGIT, OTHER, UNSURE = range(5)
CHARACTERS = 0x20000

BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
# The place of the n-th set bit of every byte.
NTH_BIT = np.argsort(1 - BITS, axis=1, kind="stable")


class EliasFano:
    """A sequence of non-negative integers that never falls.

    Each value's low bits are stored as they are. The rest goes into a bit
    array in which value ``i`` sets bit ``(value >> low) + i``; the number of
    set bits before every 64th byte makes ``select`` a short search."""

    def __init__(self, count: int, low: int, lows: np.ndarray, highs: np.ndarray, ranks: np.ndarray):
        self.count, self.low, self.lows, self.highs, self.ranks = count, low, lows, highs, ranks

    def __len__(self) -> int:
        return self.count

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype="u8")
        n = len(values)
        top = int(values[-1]) if n else 0
        low = max(0, (top // max(n, 1)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low, dtype="u8")) & np.uint64(1)
        lows = np.packbits(bits.astype("u1"), bitorder="little")
        ones = np.zeros((top >> low) + n + 1, dtype="u1")
        ones[(values >> np.uint64(low)).astype("i8") + np.arange(n)] = 1
        highs = np.packbits(ones, bitorder="little")
        highs = np.pad(highs, (0, -len(highs) % BLOCK))
        counts = np.bitwise_count(highs).reshape(-1, BLOCK).sum(axis=1, dtype="u4")
        return cls(n, low, lows, highs, np.cumsum(counts, dtype="u4") - counts)

    def select(self, at) -> np.ndarray:
        """The values at places ``at``."""
        at = np.atleast_1d(np.asarray(at, dtype="i8"))
        block = np.searchsorted(self.ranks, at, side="right") - 1
        part = self.highs.reshape(-1, BLOCK)[block]
        upto = np.cumsum(np.bitwise_count(part), axis=1, dtype="i8")
        left = at - self.ranks[block]
        byte = (upto <= left[:, None]).sum(axis=1)
        row = np.arange(len(at))
        left -= np.where(byte > 0, upto[row, byte - 1], 0)
        high = (block * BLOCK + byte) * 8 + NTH_BIT[part[row, byte], left] - at
        bit = at[:, None] * self.low + np.arange(self.low)
        lows = ((self.lows[bit >> 3] >> (bit & 7).astype("u1")) & 1).astype("i8")
        return (high << self.low) + (lows << np.arange(self.low)).sum(axis=1)

    def to_bytes(self) -> bytes:
        head = np.array([self.count, self.low, len(self.lows), len(self.highs)], dtype="<i8")
        return b"".join(a.tobytes() for a in (head, self.lows, self.highs, self.ranks.astype("<u4")))

    @classmethod
    def read(cls, data: np.ndarray, at: int) -> tuple[EliasFano, int]:
        """The sequence stored at byte ``at`` and the byte after it."""
        count, low, lows, highs = data[at:at + 32].view("<i8").tolist()
        cuts = np.cumsum([at + 32, lows, highs, highs // BLOCK * 4]).tolist()
        lows, highs, ranks = (data[a:b] for a, b in zip(cuts, cuts[1:]))
        return cls(count, low, lows, highs, ranks.view("<u4")), cuts[-1]


class TokenFile:
    """One file, from its bytes or a ``numpy.memmap`` of them."""

    def __init__(self, data: np.ndarray):
        if data[:START.start].tobytes() != MAGIC.encode():
            raise ValueError("not a file of token ids")
        self.start = int(data[START].tobytes())
        width, n, self.without_id, self.base = np.frombuffer(data[HEADER].tobytes(), "<i8").tolist()
        self.doc_ids, at = EliasFano.read(data, HEADER.stop)
        self.ends, at = EliasFano.read(data, at)
        self.ids = data[at:at + n * width].view(f"<u{width}")

    def __len__(self) -> int:
        return len(self.ends)

    def doc_id(self, at: int) -> int | None:
        return None if at < self.without_id else self.base + int(self.doc_ids.select(at - self.without_id)[0])

    def document(self, at: int) -> np.ndarray:
        """Ids of the document at place ``at``, the end id included."""
        first, end = self.ends.select([at - 1, at]) if at else (0, self.ends.select(0)[0])
        return self.ids[first:end]


def file_bytes(doc_ids: list[int | None], documents: list[bytes], width: int) -> bytes:
    """A file from its header on."""
    known = np.array([i for i in doc_ids if i is not None], dtype="i8")
    base = int(known[0]) if len(known) else 0
    ends = np.cumsum([len(d) // width for d in documents])
    head = np.array([width, ends[-1], len(doc_ids) - len(known), base], dtype="<i8")
    return b"".join([head.tobytes(), EliasFano.encode(known - base).to_bytes(), EliasFano.encode(ends).to_bytes(), *documents])


def splits_plainly(spec: dict) -> bool:
    """Whether a tokenizer drops case and white space and then merges the bytes
    of runs of letters, single digits and runs of other characters."""
    split, *rest = (spec["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
    steps = [{k: v for k, v in s.items() if k != "trim_offsets"} for s in rest]
    apart = (split.get("type"), split.get("behavior"), split.get("invert")) == ("Split", "Removed", True)
    runs = split.get("pattern", {}).get("Regex", "").split("|")[len(endings(spec)):]
    spaced = {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}
    return (apart and runs == [r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"]
            and steps == [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}]
            and (spec["normalizer"] or {}).get("normalizers") == [{"type": "NFC"}, spaced, {"type": "Lowercase"}]
            and not (any(t["normalized"] for t in spec["added_tokens"]) or spec["post_processor"] or spec["truncation"] or spec["padding"]))


def endings(spec: dict) -> list[str]:
    """Letters that stay with an apostrophe before them, such as the s of 's."""
    first = ((spec["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0].get("pattern", {}).get("Regex", "")
    return [p[1:] for p in takewhile(re.compile("'[a-z]+").fullmatch, first.split("|"))]


def kind_of(char: str) -> int:
    """SPACE, LETTER, DIGIT or OTHER where all versions of Unicode agree and the
    character neither joins with one before it nor changes its length in lower case."""
    if char in " \t\n\v\f\r":
        return SPACE
    now, before = unicodedata.category(char), unicodedata.ucd_3_2_0.category(char)
    if (len(char.lower()) > 1 or "\u1100" <= char <= "\u11ff" or now == "Cs" or not unicodedata.is_normalized("NFC", char)
            or now[0] not in "LNPS"):
        return UNSURE
    if now[0] in "LN":
        return UNSURE if before[0] != now[0] else LETTER if now[0] == "L" else DIGIT
    return OTHER if before == "Cn" or before[0] in "PS" else UNSURE


@lru_cache(maxsize=1)
def characters() -> tuple[np.ndarray, np.ndarray]:
    """The kind and the lower case of every character; the last entry is for those beyond."""
    chars = [chr(i) for i in range(CHARACTERS)]
    kinds = np.array([*map(kind_of, chars), UNSURE], dtype="u1")
    return kinds, np.array([ord(c.lower()) if k != UNSURE else 0 for c, k in zip(chars, kinds)] + [0], dtype="<u4")


class PlainWords:
    """Token ids from the same vocabulary by ``tiktoken``, which is several times
    faster. A zero byte stands for the end of a word."""

    def __init__(self, spec: dict):
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]  # as themselves; the other bytes from 256 on
        others = [b for b in range(256) if b not in printed]
        to_byte = {b: b for b in printed} | {256 + i: b for i, b in enumerate(others)}
        special = {t["content"] for t in spec["added_tokens"]}
        tokens = {t.removesuffix(suffix).translate(to_byte).encode("latin-1") + b"\0" * t.endswith(suffix): i
                  for t, i in model["vocab"].items() if t not in special}
        ranks = {t: i for t, i in tokens.items() if 0 not in t[:-1] and t != b"\0"}
        self.endings = [np.array([*map(ord, e)]) for e in endings(spec)]
        self.ends = np.zeros(max(ranks.values()) + 2, dtype=bool)
        self.ends[[i for t, i in ranks.items() if t.endswith(b"\0")]] = True
        self.encoding = tiktoken.Encoding("plain-words", pat_str=r"[^\x00]+\x00", special_tokens={},
                                          mergeable_ranks=ranks | {b"\0": len(self.ends) - 1})

    @staticmethod
    def fits(model: dict) -> bool:
        """Whether merges are in id order, so that both libraries merge alike."""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made = [model["vocab"]["".join(m)] for m in merges]
        return bool(model["end_of_word_suffix"] and made == sorted(set(made)) and made[0] >= 512
                    and not (model["dropout"] or model["ignore_merges"]))

    def _words(self, chars: np.ndarray, kinds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """All words with their zero byte, and how many end before each character."""
        ends = np.append(kinds[1:] != kinds[:-1], True) | (kinds == DIGIT)
        quotes = np.flatnonzero((chars == ord("'")) & ends & (np.append(SPACE, kinds[:-1]) != OTHER))
        for ending in self.endings:
            after = quotes[:, None] + np.arange(1, len(ending) + 1)
            own = (chars[np.minimum(after, len(chars) - 1)] == ending).all(axis=1)
            ends[quotes[own]], ends[quotes[own] + len(ending)] = False, True
            quotes = quotes[~own]
        ends &= kinds != SPACE
        before = np.cumsum(ends) - ends
        own = np.flatnonzero(kinds != SPACE)
        out = np.zeros(len(own) + int(ends.sum()), dtype="<u4")
        out[np.arange(len(own)) + before[own]] = chars[own]
        data = out.tobytes().decode("utf-32-le").encode()
        edges = np.append(0, np.flatnonzero(np.frombuffer(data, "u1") == 0) + 1).astype("i4")
        return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)]), before

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, where each text's begin and end, and which texts have
        characters that only the other library is sure to read alike."""
        kinds, lower = characters()
        chars = np.minimum(np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), "<u4"), CHARACTERS)
        starts = np.cumsum([0] + [len(t) + 1 for t in texts])
        found = kinds[chars]
        unsure = np.zeros(len(texts), dtype=bool)
        unsure[np.searchsorted(starts, np.flatnonzero(found == UNSURE), side="right") - 1] = True
        found[found == UNSURE] = SPACE
        words, before = self._words(lower[chars], found)
        words = words.dictionary_encode()
        # Every different word is encoded once.
        ids = self.encoding.encode_to_numpy(b"".join(words.dictionary.to_pylist()).decode())
        edges = np.append(0, np.flatnonzero(self.ends[ids]) + 1)
        at = words.indices.to_numpy()
        size = np.diff(edges)[at]
        total = np.append(0, np.cumsum(size))
        ids = ids[np.repeat(edges[at] - total[:-1], size) + np.arange(total[-1])]
        return ids, total[np.append(before, len(at))[starts]], unsure


class WordIds:
    """Token ids of texts as bytes."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        self.plain = PlainWords(spec) if splits_plainly(spec) and PlainWords.fits(spec["model"]) else None
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4

    def of_texts(self, texts: list[str]) -> list[bytes]:
        out, left = [b""] * len(texts), range(len(texts))
        if self.plain and texts:
            ids, edges, unsure = self.plain.encode(texts)
            ids, edges = ids.astype(f"<u{self.width}").tobytes(), (edges * self.width).tolist()
            out = [ids[a:b] for a, b in zip(edges, edges[1:])]
            left = [i for i, t in enumerate(texts) if unsure[i] or any(s in t for s in self.special)]
        for i, found in zip(left, self.tokenizer.encode_batch([texts[i] for i in left], add_special_tokens=False)):
            out[i] = np.array(found.ids, dtype=f"<u{self.width}").tobytes()
        return out


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """Tasks that run one after the other in a Python process share the vocabulary."""
    return WordIds(definition)


def in_parts(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts (null as empty) of about PART_CHARS characters at a time."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        ids.append(doc_id)
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= PART_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, path: str, id_col: str = "doc_id",
                      text_col: str = "text", file_ids: int = FILE_IDS) -> str:
    """Write the ids of every document, each closed by ``end_id``, to new files
    in the new folder ``path``, in ascending order of the integer document id.

    A file takes whole documents until it has ``file_ids`` ids. A null text
    counts as empty. Null ids come first; they and repeated ids keep a document
    for each row. Without documents there is no file."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()

    def encode(batches):
        words = word_ids(definition)
        end = np.array([end_id], dtype=f"<u{words.width}").tobytes()
        part, before, ids, found, size = TaskContext.get().partitionId(), 0, [], [], 0

        def row():
            return pa.RecordBatch.from_pylist([{"part": part, "before": before, "size": size,
                                                "content": file_bytes(ids, found, words.width)}], schema)

        for batch in batches:
            for doc_ids, texts in in_parts(batch):
                for doc_id, encoded in zip(doc_ids, words.of_texts(texts)):
                    ids.append(doc_id)
                    found.append(encoded + end)
                    size += len(found[-1]) // words.width
                    if size >= file_ids:
                        yield row()
                        before, ids, found, size = before + size, [], [], 0
        if ids:
            yield row()

    schema = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("size", pa.int64()), ("content", pa.binary())])
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    files = written(ordered.mapInArrow(encode, "part int, before long, size long, content binary"), "token-files")
    # One row per task, however many documents there are.
    sizes = sorted(files.groupBy("part").agg(F.sum("size")).collect())
    starts = np.cumsum([0] + [n for _, n in sizes]).tolist()
    offsets = docs.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts)], "part int, offset long")
    head = F.concat(F.lit(MAGIC), F.lpad((F.col("offset") + F.col("before")).cast("string"), START.stop - START.start, "0"))
    # The text writer puts bytes out as they are, on every file system and
    # safely when tasks are repeated.
    (files.join(F.broadcast(offsets), "part").select(F.concat(head.cast("binary"), "content").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))
    return path


def _rows(file: TokenFile) -> Iterator[pa.RecordBatch]:
    """All documents of a file, in batches of about BATCH_IDS ids."""
    ends = np.concatenate([[0], file.ends.select(np.arange(len(file)))])
    doc_ids = [None] * file.without_id + (file.base + file.doc_ids.select(np.arange(len(file.doc_ids)))).tolist()
    at = 0
    while at < len(file):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + BATCH_IDS, side="right")) - 1)
        own = ends[at:to + 1]
        ids = file.ids[own[0]:own[-1]].astype("<u4").tobytes()
        cuts = ((own - own[0]) * 4).tolist()
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids[at:to], pa.int64()), pa.array(file.start + own[:-1]), pa.array(np.diff(own)),
             pa.array([ids[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])
        at = to


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the folder:
    the ids of all documents before it, its own number, and its ids as
    little-endian unsigned 32-bit integers."""
    def decode(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield from _rows(TokenFile(np.frombuffer(content.as_buffer(), dtype="u1")))

    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary"))
