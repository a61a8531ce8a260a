"""Paragraphs that several documents hold, exactly or nearly, by MinHash bands.

A paragraph is a line. Each sentence of a longer paragraph also takes part on
its own, so that a passage meets its copy in a paragraph that is otherwise
different. Equal shingle sets are one node, so copies cost nothing
after the first step. Nodes that agree on a whole band of minimum hashes meet in
a bucket. Each first meets the smallest node of its bucket, which joins large
groups with few pairs; then nodes of a bucket that are still in different groups
meet each other. Pairs count only if their exact Jaccard similarity reaches the
threshold, and connected pairs form a component.

Most bands meet no other node. A first step finds those that do from five bytes
a band, and only nodes with such a band are shuffled with their shingles. For
each node, both steps use the paragraphs of one document that holds it.

With 16 bands of 5 hashes, a pair at a similarity of 0.8 meets with a
probability of 0.998.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from clvforge.llm.bits import among, bit_array, bits_for
from clvforge.llm.ngram_join import set_hash
from clvforge.llm.shingles import STEP, mix, placed_words, slices, word_runs
from clvforge.operators.names import connected_clusters
from clvforge.session import written

BANDS, ROWS = 16, 5
FACTORS = np.array([xxhash.xxh3_64_intdigest(bytes([i])) | 1 for i in range(BANDS * ROWS)], dtype="u8")
# Bands that are compared in one group, on average, and the least number of groups.
GROUP, GROUPS = 1 << 22, 256
WIDTH = 5


class Sets(NamedTuple):
    """Shingle sets of paragraphs and sentences, one after the other."""

    text: np.ndarray
    paragraph: np.ndarray
    sentence: np.ndarray  # -1 for a whole paragraph
    node: np.ndarray
    edges: np.ndarray  # where each set starts in ``shingles``, and the end
    shingles: np.ndarray

    @property
    def size(self) -> np.ndarray:
        return np.diff(self.edges)


def paragraph_sets(texts: list[bytes], words: int, min_words: int) -> Sets:
    """The sets of all paragraphs with enough words, and of the sentences with
    enough words where a paragraph has several."""
    data = b"\n".join(texts)
    each, starts, ends = placed_words(data)
    each = mix(each)
    raw = np.frombuffer(data, dtype="u1")
    breaks = np.flatnonzero(raw == ord("\n"))
    line = np.searchsorted(breaks, starts)
    new_line = np.diff(line, prepend=-1) > 0
    stop = np.isin(raw[ends - 1], list(b".!?"))
    new_sentence = new_line | np.concatenate([[False], stop[:-1]])[:len(stop)]

    lines, sentences = np.flatnonzero(new_line), np.flatnonzero(new_sentence)
    first = np.searchsorted(sentences, lines)  # each line's first sentence
    several = np.diff(first, append=len(sentences))
    number = np.arange(len(sentences)) - np.repeat(first, several)
    inner = np.repeat(several > 1, several)
    begin = np.concatenate([lines, sentences[inner]])
    length = np.concatenate([np.diff(lines, append=len(each)), np.diff(sentences, append=len(each))[inner]])
    number = np.concatenate([np.full(len(lines), -1), number[inner]])
    enough = length >= max(min_words, 1)
    begin, length, number = begin[enough], length[enough], number[enough]

    count = np.maximum(length - words + 1, 1)
    edges = np.concatenate([[0], np.cumsum(count)])
    at = np.repeat(begin - edges[:-1], count) + np.arange(edges[-1])
    shingles = np.empty(edges[-1], dtype="u8")
    for n in range(min(min_words, words), words + 1):  # fewer words than a shingle has are one shingle
        chosen = np.repeat(np.minimum(length, words) == n, count)
        shingles[chosen] = word_runs(each, n)[at[chosen]]
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        shingles[a:b].sort()
    distinct = np.ones(len(shingles), dtype=bool)
    distinct[1:] = shingles[1:] != shingles[:-1]
    distinct[edges[:-1]] = True
    edges = np.concatenate([[0], np.cumsum(distinct)])[edges]
    shingles = shingles[distinct]
    node = np.fromiter((set_hash(shingles[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())), "i8", len(begin))

    text_starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    text = np.searchsorted(text_starts, starts[begin], side="right") - 1
    return Sets(text, line[begin] - np.searchsorted(breaks, text_starts)[text], number, node, edges, shingles)


def different(batch: pa.RecordBatch, words: int, min_words: int, percent: int, holders: np.ndarray) -> Sets:
    """The sets of the nodes whose holder is in the batch, each once, without
    those too small to be similar to any other."""
    sets = paragraph_sets(batch.column("text").to_pylist(), words, min_words)
    held = np.flatnonzero(among(sets.node ^ batch.column("key").to_numpy()[sets.text], holders))
    _, first = np.unique(sets.node[held], return_index=True)
    first = held[first]
    size = sets.size[first]
    first = first[100 * size >= percent * (size + 1)]
    count = sets.size[first]
    edges = np.concatenate([[0], np.cumsum(count)])
    at = np.repeat(sets.edges[first] - edges[:-1], count) + np.arange(edges[-1])
    return Sets(sets.text[first], sets.paragraph[first], sets.sentence[first], sets.node[first], edges, sets.shingles[at])


def band_hashes(sets: Sets) -> np.ndarray:
    """One hash per set and band of the minimum hashes of the set."""
    out = np.empty((len(sets.node), BANDS), dtype="u8")
    if len(out):
        for band in range(BANDS):
            found = np.full(len(out), band, dtype="u8")
            for factor in FACTORS[band * ROWS:(band + 1) * ROWS]:
                found = mix(found * STEP + np.minimum.reduceat(sets.shingles * factor, sets.edges[:-1]))
            out[:, band] = found
    return out


def members(texts: DataFrame, words: int, min_words: int) -> DataFrame:
    """One row per paragraph or sentence: document, numbers, node and set size."""

    def run(batches):
        for batch in slices(batches):
            sets = paragraph_sets(batch.column("text").to_pylist(), words, min_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(sets.text)), pa.array(sets.paragraph),
                 pa.array(sets.sentence, mask=sets.sentence < 0), pa.array(sets.node), pa.array(sets.size)],
                names=["id", "paragraph", "sentence", "node", "n"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, paragraph long, sentence long, node long, n long")


def packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Binary values that hold the numbers between two edges each."""
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * values.itemsize).astype("i4")),
                                                               pa.py_buffer(values)])


def met_bands(texts: DataFrame, words: int, min_words: int, percent: int, holders, groups: int) -> DataFrame:
    """``value``: the lower half of each band hash that different nodes have.

    The upper half deals the bands to groups. A byte that depends on node and
    band tells copies of a node from other nodes."""

    def run(batches):
        for batch in slices(batches):
            sets = different(batch, words, min_words, percent, holders.value)
            bands = band_hashes(sets)
            mark = (mix(bands ^ sets.node.view("u8")[:, None]) >> np.uint64(56)).astype("u1").ravel()
            bands = bands.ravel()
            group = (bands >> np.uint64(32)) % np.uint64(groups)
            order = np.argsort(group, kind="stable")
            edges = np.searchsorted(group[order], np.arange(groups + 1, dtype="u8"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(groups)), packed(bands[order].astype("u4"), edges), packed(mark[order], edges)],
                names=["group", "bands", "marks"])

    def compare(table: pa.Table) -> pa.Table:
        bands, marks = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("bands", "u4"), ("marks", "u1")))
        found = np.unique(bands.astype("u8") << np.uint64(8) | marks) >> np.uint64(8)
        return pa.table({"value": np.unique(found[1:][found[1:] == found[:-1]]).view("i8")})

    return (texts.mapInArrow(run, "group long, bands binary, marks binary").groupBy("group")
            .applyInArrow(compare, "value long"))


def meeting_sets(texts: DataFrame, words: int, min_words: int, percent: int, holders, met: np.ndarray) -> DataFrame:
    """``(node, n, shingles, buckets)`` of the nodes with a band among ``met``.
    Some nodes may come more than once."""
    sent = texts.sparkSession.sparkContext.broadcast(met)

    def run(batches):
        for batch in slices(batches):
            sets = different(batch, words, min_words, percent, holders.value)
            bands = band_hashes(sets)
            chosen = among(bands, sent.value)
            some = np.flatnonzero(chosen.any(axis=1))
            ends = np.concatenate([[0], np.cumsum(chosen.sum(axis=1)[some])]).astype("i4")
            shingles = [packed_set(sets.shingles[a:b]) for a, b in zip(sets.edges[some].tolist(), sets.edges[some + 1].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(sets.node[some]), pa.array(sets.size[some]), pa.array(shingles, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(bands[chosen].view("i8")))],
                names=["node", "n", "shingles", "buckets"])

    return texts.mapInArrow(run, "node long, n long, shingles binary, buckets array<long>")


def packed_set(shingles: np.ndarray) -> bytes:
    """The upper five bytes of each shingle, enough to compare two sets."""
    return (shingles >> np.uint64(24)).view("u1").reshape(-1, 8)[:, :WIDTH].tobytes()


def unpacked_set(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // WIDTH, 8), dtype="u1")
    out[:, :WIDTH] = np.frombuffer(data, dtype="u1").reshape(-1, WIDTH)
    return out.view("u8").ravel()


@F.pandas_udf(LongType())
def overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    """The number of shingles that two sets have in common."""
    both = [np.sort(unpacked_set(x + y)) for x, y in zip(a, b)]
    return pd.Series([np.count_nonzero(s[1:] == s[:-1]) for s in both], dtype="int64")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``name_a``, ``name_b``) that reach the threshold."""
    sets = sets.select("node", "shingles").dropDuplicates(["node"])
    for name in ("name_a", "name_b"):
        pairs = pairs.join(sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}")), name)
    both = (F.octet_length("set_name_a") + F.octet_length("set_name_b")) / WIDTH
    return (pairs.withColumn("n", overlap("set_name_a", "set_name_b"))
            .where(100 * F.col("n") >= percent * (both - F.col("n"))).select("name_a", "name_b"))


def repeated_paragraphs(docs: DataFrame, words: int = 5, percent: int = 80, min_words: int = 5,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, paragraph, sentence, component_id, repeated)``: paragraphs and
    sentences of at least ``min_words`` words that documents with different ids
    share.

    ``paragraph`` counts lines from 0, and ``sentence`` the sentences of a line;
    it is null for a whole paragraph. ``component_id`` is the smallest id that
    holds a paragraph of the component. ``repeated`` is false for the first
    paragraph of a component alone, so removing the others leaves one of each.
    Rows without a text or an id take no part. Words are compared with A-Z
    lower-cased."""
    spark = docs.sparkSession
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
             .where("id is not null and text is not null").withColumn("key", F.xxhash64("id")))
    found = written(members(texts, words, min_words), "paragraphs")
    place = F.struct("id", "paragraph", "sentence")
    each = written(found.groupBy("node").agg(F.min(place).alias("first"), F.max("id").alias("last"), F.min(F.xxhash64("id")).alias("key")),
                   "paragraph-nodes")
    count = each.count()
    holders = spark.sparkContext.broadcast(bit_array(each.select(F.col("node").bitwiseXOR(F.col("key")).alias("value")), bits_for(count)))
    met = written(met_bands(texts, words, min_words, percent, holders, max(GROUPS, count * BANDS // GROUP)), "paragraph-bands")
    sets = written(meeting_sets(texts, words, min_words, percent, holders, bit_array(met, bits_for(met.count()))), "paragraph-sets")
    buckets = sets.select("node", "n", F.explode("buckets").alias("bucket"))
    meeting = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    shared = written(buckets.join(meeting.select("bucket", "low"), "bucket"), "paragraph-buckets")

    near = shared.where("low < node").select(F.col("low").alias("name_a"), F.col("node").alias("name_b")).distinct()
    links = written(similar(near, sets, percent), "paragraph-links")
    names = sets.select(F.col("node").alias("name"))
    groups = written(connected_clusters(names, links).select(F.col("name").alias("node"), "cluster"), "paragraph-groups")

    marked = shared.select("bucket", "node", "n").join(groups, "node")
    apart = marked.groupBy("bucket").agg(F.min("cluster").alias("c1"), F.max("cluster").alias("c2")).where("c1 < c2")
    marked = written(marked.join(apart.select("bucket"), "bucket").distinct(), "paragraph-open")
    other = marked.select("bucket", *(F.col(c).alias(f"other_{c}") for c in ("node", "n", "cluster")))
    across = (marked.join(other, "bucket").where("node < other_node and cluster != other_cluster")
              .where(100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n"))
              .select(F.col("node").alias("name_a"), F.col("other_node").alias("name_b")).distinct())
    links = links.unionByName(written(similar(across, sets, percent), "paragraph-links"))
    groups = connected_clusters(names, links).where("size > 1").select(F.col("name").alias("node"), "cluster")

    each = written(each.join(groups, "node", "left").where("cluster is not null or first.id < last")
                   .withColumn("cluster", F.coalesce("cluster", "node")), "paragraph-members")
    first = each.groupBy("cluster").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first.id < last")
    return (found.join(each.select("node", "cluster").join(first, "cluster"), "node")
            .select(F.col("id").alias(id_col), "paragraph", "sentence", F.col("first.id").alias("component_id"),
                    (~place.eqNullSafe(F.col("first"))).alias("repeated")))
