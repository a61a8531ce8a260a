"""Removal of text that an earlier document already holds, by prefix-free parsing.

Every byte covered by a string of ``length`` bytes that also starts in a
document with a smaller id goes.

* A rolling hash cuts each document into phrases at places that depend on the
  text alone, so repeated text gives repeated phrases. A phrase runs on for
  ``length - 1`` bytes after the next cut: every string of ``length`` bytes lies
  within the phrase it starts in.
* The dictionary names the smallest id each distinct phrase occurs in. A phrase
  met again in a later document is repeated as a whole and needs no more work.
* The suffixes of the other phrases are dealt into groups that start alike. A
  suffix stands under the part of its first ``length`` bytes that has the
  smallest hash; neighbouring suffixes under one part stay together as one piece
  of text. Parts that only one document holds are left out.
* Each group has a suffix array. Suffixes with the same first ``length`` bytes
  are neighbours there, and all but those of the smallest id are repeated.
* The suffixes under a part that very many documents hold would fill one task.
  They are compared one by one, by hash.

Texts are read once for each step. Besides hashes, only the pieces under shared
parts are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.llm.bits import among, bit_array, bits_for
from clvforge.llm.shingles import INVERSES, POWERS, STRETCH, VALUES, mix, slices
from clvforge.session import written

# Bytes between two cuts, on average. A power of two.
PHRASE = 256
OTHER_VALUES = mix(VALUES) | np.uint64(1)
LAST = 2**63 - 1
# Documents whose suffixes are in memory together. At most 256.
ROWS = 250
# Parts are told apart by 40 bits: 8 for the shard that counts them, 32 within it.
SHARD_BITS = 8
PART_BITS = SHARD_BITS + 32
# Pieces of text in a suffix array, on average, and documents from which on a
# part's suffixes are compared one by one. Neither changes the result.
GROUP_PIECES = 20_000
COMMON = 20_000


def run_hashes(data: np.ndarray, n: int, values: np.ndarray = VALUES) -> np.ndarray:
    """A hash of the ``n`` bytes from each place on."""
    out = np.empty(max(len(data) - n + 1, 0), dtype="u8")
    step = STRETCH - n
    for at in range(0, len(out), step):
        part = data[at:at + step + n - 1]
        sums = np.zeros(len(part) + 1, dtype="u8")
        np.cumsum(values[part] * POWERS[:len(part)], out=sums[1:])
        rows = len(part) - n + 1
        out[at:at + rows] = (sums[n:] - sums[:rows]) * INVERSES[:rows]
    return mix(out)


def cuts(data: np.ndarray, length: int) -> np.ndarray:
    """Where the phrases of a text start. A cut right after another does not
    count, or a text of one repeated letter could be cut at every byte."""
    part = length // 2
    if len(data) < length:
        return np.empty(0, dtype="int64")
    found = run_hashes(data, part)[1:len(data) - length + 1] & np.uint64(PHRASE - 1)
    at = np.flatnonzero(found == 0) + 1
    return np.concatenate([[0], at[np.diff(at, prepend=-part) > part]])


def phrases(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """All phrases of a batch: row, first byte, number of suffixes, 128-bit hash
    and bytes of each."""
    row, start, count, found = [], [], [], []
    for i, text in enumerate(batch.column("text").to_pylist()):
        at = cuts(np.frombuffer(text, dtype="u1"), length)
        ends = np.append(at[1:], len(text) - length + 1)[:len(at)]
        row.append(np.full(len(at), i))
        start.append(at)
        count.append(ends - at)
        found += [text[a:b] for a, b in zip(at.tolist(), (ends + length - 1).tolist())]
    hashed = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, found)), dtype="i8").reshape(-1, 2)
    return *(np.concatenate([np.empty(0, "i8"), *x]) for x in (row, start, count)), hashed, found


def parse(texts: DataFrame, length: int) -> DataFrame:
    """One row per phrase: its document, place and hash."""

    def run(batches):
        for batch in slices(batches):
            row, start, count, hashed, _ = phrases(batch, length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(row)), batch.column("id").take(pa.array(row)), pa.array(start),
                 pa.array(count), pa.array(hashed[:, 0]), pa.array(hashed[:, 1])],
                names=["doc", "id", "start", "count", "k1", "k2"])

    return texts.mapInArrow(run, "doc long, id long, start long, count long, k1 long, k2 long")


def suffixes(phrases: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """The bytes of all phrases, and for each suffix of at least ``length``
    bytes its place among them, its phrase and its place there."""
    _, offsets, data = phrases.buffers()
    edges = np.frombuffer(offsets, dtype="i4")[phrases.offset:phrases.offset + len(phrases) + 1]
    data = np.frombuffer(data, dtype="u1")[edges[0]:edges[-1]]
    edges = edges - edges[0]
    counts = np.diff(edges) - length + 1
    phrase = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
    return data, edges[phrase] + inside, phrase, inside


def least_parts(data: np.ndarray, length: int) -> np.ndarray:
    """The smallest hash of a part within the ``length`` bytes from each place on."""
    least, width, wanted = run_hashes(data, length // 2), 1, length - length // 2 + 1
    while width < wanted:
        more = min(width, wanted - width)
        least = np.minimum(least[:-more], least[more:])
        width += more
    return least >> np.uint64(64 - PART_BITS)


def over_suffixes(texts: DataFrame, length: int, firsts, schema: str, columns) -> DataFrame:
    """``columns(row, doc, id, place, part, new, data, at)`` for the suffixes of
    all phrases that no earlier document holds. ``new`` marks where the part or
    the phrase changes."""

    def run(batches):
        for batch in slices(batches, ROWS):
            row, start, _, hashed, found = phrases(batch, length)
            ids = batch.column("id").to_numpy()
            first = np.flatnonzero(among(hashed[:, 0] ^ ids[row], firsts.value))
            if not len(first):
                continue
            data, at, phrase, inside = suffixes(pa.array([found[i] for i in first], pa.binary()), length)
            part = least_parts(data, length)[at]
            new = np.concatenate([[True], (part[1:] != part[:-1]) | (phrase[1:] != phrase[:-1])])
            source = row[first][phrase]
            yield pa.RecordBatch.from_pydict(columns(source, batch.column("doc").to_numpy()[source], ids[source],
                                                     start[first][phrase] + inside, part, new, data, at))

    return texts.mapInArrow(run, schema)


def two_places(part: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The two of ``2**width`` bits that stand for a part in its shard."""
    return part >> (32 - width), part * np.uint32(0x9E3779B1) >> (32 - width)


class SharedParts:
    """The parts that several documents hold, as a bit array in which others may
    be found too, and those that at least ``common`` documents hold."""

    def __init__(self, texts: DataFrame, length: int, firsts, common: int):
        def parts(row, doc, ids, place, part, new, data, at):
            # Each document counts once.
            found = np.unique(part[new] << np.uint64(8) | row[new].astype("u8")) >> np.uint64(8)
            cuts = np.searchsorted(found, np.arange(1 << SHARD_BITS, dtype="u8") << np.uint64(32))
            each = np.split(found.astype("<u4"), cuts[1:])
            return {"shard": pa.array(range(len(each)), pa.int32()), "parts": pa.array([e.tobytes() for e in each], pa.binary())}

        def count(rows: pa.Table) -> pa.Table:
            found, n = np.unique(np.frombuffer(b"".join(rows.column("parts").to_pylist()), "<u4"), return_counts=True)
            return pa.table({"shard": rows.column("shard")[:1], "pieces": pa.array([int(n[n > 1].sum())]),
                             "n": pa.array([int(np.count_nonzero(n > 1))]), "parts": pa.array([found[n > 1].tobytes()], pa.binary()),
                             "common": pa.array([found[n >= common].tobytes()], pa.binary())})

        counted = written(over_suffixes(texts, length, firsts, "shard int, parts binary", parts).groupBy("shard")
                          .applyInArrow(count, "shard int, pieces long, n long, parts binary, common binary"), "shared-parts")
        self.pieces, n = (x or 0 for x in counted.agg(F.sum("pieces"), F.sum("n")).first())
        self.width = width = bits_for(n) - SHARD_BITS

        def mark(batches):
            for batch in batches:
                out = []
                for found in batch.column("parts").to_pylist():
                    bits = np.zeros(1 << width, dtype="u1")
                    for at in two_places(np.frombuffer(found, "<u4"), width):
                        bits[at] = 1
                    out.append(np.packbits(bits, bitorder="little").tobytes())
                yield pa.RecordBatch.from_arrays([batch.column("shard"), pa.array(out, pa.binary())], names=["shard", "bits"])

        self.bits = np.zeros((1 << SHARD_BITS, 1 << (width - 3)), dtype="u1")
        for shard, bits in counted.select("shard", "parts").mapInArrow(mark, "shard int, bits binary").collect():
            self.bits[shard] = np.frombuffer(bits, "u1")
        self.common = np.sort(np.concatenate([np.empty(0, "u8"), *(
            np.frombuffer(r["common"], "<u4").astype("u8") + (r["shard"] << 32)
            for r in counted.where("octet_length(common) > 0").select("shard", "common").collect())]).astype("u8"))

    def holds(self, part: np.ndarray) -> np.ndarray:
        shard = (part >> np.uint64(32)).astype("i8")
        one, two = (self.bits[shard, at >> 3] >> (at & 7).astype("u1") for at in two_places(part.astype("u4"), self.width))
        return one & two & 1 == 1


def repeated_in_group(pieces: pa.Table, length: int) -> pa.Table:
    """``(doc, start, count)``: runs of suffixes that a piece with a smaller id
    has too, found in the suffix array of all ``pieces``."""
    data, at, piece, inside = suffixes(pieces.column("piece").combine_chunks(), length)
    ids = pieces.column("id").to_numpy()[piece]
    strings = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))[at]
    array = np.argsort(strings)
    strings = strings[array]
    edges = np.flatnonzero(np.concatenate([[True], strings[1:] != strings[:-1]]))
    least = np.repeat(np.minimum.reduceat(ids[array], edges), np.diff(edges, append=len(array)))
    gone = np.empty(len(array), dtype=bool)
    gone[array] = ids[array] > least
    new = np.concatenate([[True], (gone[1:] != gone[:-1]) | (piece[1:] != piece[:-1])])
    begin = np.flatnonzero(new)
    count = np.diff(begin, append=len(new))[gone[begin]]
    begin = begin[gone[begin]]
    return pa.table({"doc": pieces.column("doc").to_numpy()[piece[begin]],
                     "start": pieces.column("start").to_numpy()[piece[begin]] + inside[begin], "count": count})


def later(rows: DataFrame, *key: str) -> DataFrame:
    """The rows whose key also occurs under a smaller id."""
    first = rows.groupBy(*key).agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return rows.join(first.select(*key, "low"), list(key)).where("id > low").select("doc", "start", "count")


def repeated_starts(texts: DataFrame, length: int, common: int) -> DataFrame:
    """``(doc, start, count)``: runs of places from which ``length`` bytes also
    start in an earlier document."""
    send = texts.sparkSession.sparkContext.broadcast
    parsed = written(parse(texts, length), "parse")
    dictionary = parsed.groupBy("k1", "k2").agg(F.min("id").alias("id"))
    firsts = send(bit_array(dictionary.select(F.col("k1").bitwiseXOR(F.col("id")).alias("value")), bits_for(parsed.count())))
    parts = SharedParts(texts, length, firsts, common)
    shared, groups = send(parts), 1 + parts.pieces // GROUP_PIECES

    def pieces(row, doc, ids, place, part, new, data, at):
        begin = np.flatnonzero(new)
        ends = at[np.append(begin[1:], len(new)) - 1] + length
        chosen = shared.value.holds(part[begin]) & ~np.isin(part[begin], shared.value.common)
        begin, ends, whole = begin[chosen], ends[chosen], data.tobytes()
        return {"group": (part[begin] % np.uint64(groups)).astype("i4"), "doc": doc[begin], "id": ids[begin], "start": place[begin],
                "piece": pa.array([whole[a:b] for a, b in zip(at[begin].tolist(), ends.tolist())], pa.binary())}

    def single(row, doc, ids, place, part, new, data, at):
        chosen = np.isin(part, shared.value.common)
        h1, h2 = (run_hashes(data, length, v)[at[chosen]].view("i8") for v in (VALUES, OTHER_VALUES))
        return {"h1": h1, "h2": h2, "doc": doc[chosen], "id": ids[chosen], "start": place[chosen]}

    found = (over_suffixes(texts, length, firsts, "group int, doc long, id long, start long, piece binary", pieces)
             .groupBy("group").applyInArrow(lambda rows: repeated_in_group(rows, length), "doc long, start long, count long"))
    found = later(parsed, "k1", "k2").unionByName(found)
    if len(parts.common):
        compared = written(over_suffixes(texts, length, firsts, "h1 long, h2 long, doc long, id long, start long", single),
                           "common-suffixes").withColumn("count", F.lit(1).cast("long"))
        found = found.unionByName(later(compared, "h1", "h2"))
    return found


def drop_repeated_text(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text",
                       common: int = COMMON) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``:
    bytes of the text, bytes removed, runs removed, and the bytes that stay.

    Ids are whole numbers. Texts are judged as they are given, not as they are
    after removals, and matches never cross documents. A null text is empty.
    Rows with the same id do not count as earlier than one another, and a row
    without an id comes after all others. ``kept`` is binary, since a removed
    run may end within a character. Text that at least ``common`` documents
    share is compared in another way, with the same result."""
    given = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    texts = (docs.select(F.col(id_col).alias("given_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("id"),
                         given.alias("text")).withColumn("doc", F.xxhash64("id", "text")))
    starts = written(repeated_starts(texts.select("doc", "id", "text"), length, common).groupBy("doc")
                     .agg(F.collect_list(F.struct("start", "count")).alias("starts")), "repeated-starts")
    changed = texts.sparkSession.sparkContext.broadcast(bit_array(starts.select(F.col("doc").alias("value")), bits_for(starts.count())))

    def kept(ids, texts, starts):
        removed, spans, kept = [], [], []
        for text, runs in zip(texts, starts):
            if not runs.is_valid:
                removed.append(0)
                spans.append(0)
                kept.append(text)
                continue
            start, count = (runs.values.field(i).to_numpy() for i in (0, 1))
            change = (np.bincount(start, minlength=len(text) + 1)
                      - np.bincount(start + count + length - 1, minlength=len(text) + 1))
            gone = np.cumsum(change)[:-1] > 0
            removed.append(int(gone.sum()))
            spans.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
            kept.append(np.frombuffer(text, dtype="u1")[~gone].tobytes())
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([len(t) for t in texts], pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
             pa.array(kept, pa.binary())], names=[id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    def whole(batches):
        for batch in slices(batches):
            batch = batch.filter(pa.array(~among(batch.column("doc").to_numpy(), changed.value)))
            yield kept(batch.column("given_id"), batch.column("text").to_pylist(), pa.nulls(len(batch)))

    def cut(batches):
        for batch in slices(batches):
            yield kept(batch.column("given_id"), batch.column("text").to_pylist(), batch.column("starts"))

    def to_cut(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array(among(batch.column("doc").to_numpy(), changed.value)))

    # Only texts that lose something are shuffled.
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    texts = texts.select("given_id", "doc", "text")
    return (texts.mapInArrow(to_cut, texts.schema).join(starts, "doc", "left").select("given_id", "text", "starts")
            .mapInArrow(cut, schema).unionByName(texts.mapInArrow(whole, schema)))
