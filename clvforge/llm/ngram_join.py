"""Exact similarity join of documents on their word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold given in percent.

* All shingles have one global order: rare ones by hash, then the most frequent
  ones by count. Linked documents share at least ``m`` of the first
  ``n - ceil(t * n) + m`` shingles of each, so only these are compared, and a
  document with fewer shared ones among them has no links. Passages that many
  documents contain stand last in the order and are seldom among them.
* Documents with equal sets are one node from the start.
* Every shingle first proposes two of its documents as partners for all others:
  those with the fewest shingles of their own, such as the text that the others
  were copied from. That joins large groups of near copies with a number of
  pairs in proportion to their size. Afterwards, pairs are only formed between
  documents of one shingle that are not yet connected.
* Shingles that a document shares with no other one limit what it can have in
  common with any. Pairs that this rules out are not compared.
* Similarity is counted exactly by vertical partitioning: the order of hashes
  is cut into fragments, each fragment counts the overlap of its part of a
  pair, and the counts are summed per pair. Pairs that the first fragment
  already rules out never load the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from clvforge.llm.shingles import shingle_set, slices
from clvforge.operators.names import connected_clusters
from clvforge.session import written

# Shingles with a place at the end of the global order, and how many of the
# documents read together must share one to propose it. Neither changes the result.
FREQUENT = 1 << 17
SHARED = 3
FRAGMENTS = 8
FILTER_BITS = 26


def frequent_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """The most frequent shingles, from rare to common; at most ``FREQUENT``."""

    def count(batches):
        for batch in slices(batches):
            sets = [shingle_set(t, words) for t in batch.column(0).to_pylist()]
            found, n = np.unique(np.concatenate([np.empty(0, "u8"), *sets]), return_counts=True)
            common = n >= SHARED
            yield pa.RecordBatch.from_arrays([pa.array(found[common].view("i8")), pa.array(n[common])],
                                             names=["shingle", "n"])

    counts = texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT).select("shingle").toArrow()
    return top.column(0).to_numpy().view("u8")[::-1]


def least_shared(n):
    """How many first shingles a document of ``n`` must share; for numbers and
    columns alike. Longer documents share some by chance, so they need more."""
    return 1 + (n - n % 32) / 32


def first_shingles(shingles: np.ndarray, common: np.ndarray, rank: np.ndarray, percent: int) -> np.ndarray:
    """The part of a document's shingles that every linked document meets."""
    n = len(shingles)
    size = n - -(-percent * n // 100) + int(least_shared(n)) if n else 0
    at = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
    is_common = common[at] == shingles if len(common) else np.zeros(n, bool)
    first = shingles[~is_common][:size]
    if len(first) < size:
        rest = np.flatnonzero(is_common)
        first = np.concatenate([first, shingles[rest[np.argsort(rank[at[rest]])[:size - len(first)]]]])
    return first


def last_place(first: np.ndarray, common: np.ndarray, rank: np.ndarray) -> int:
    """The place of the last of the ``first_shingles`` in the global order."""
    if not len(first):
        return 0
    at = min(int(np.searchsorted(common, first[-1])), max(len(common) - 1, 0))
    return (1 << 62) + int(rank[at]) if len(common) and common[at] == first[-1] else int(first[-1]) >> 2


def describe(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``(id, n, node, first, last)``: set size, hash of the whole set, the
    shingles to compare, and the place of the last of these in the global order."""
    order = frequent_shingles(texts, words)
    by_hash = np.argsort(order)
    sent = texts.sparkSession.sparkContext.broadcast((order[by_hash], by_hash))
    id_type = texts.schema["id"].dataType.simpleString()

    def run(batches):
        common, rank = sent.value
        for batch in slices(batches):
            sets = [shingle_set(t, words) for t in batch.column(1).to_pylist()]
            first = [first_shingles(s, common, rank, percent) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_hash(s) for s in sets], pa.int64()), pa.array([f.view("i8") for f in first], pa.list_(pa.int64())),
                 pa.array([last_place(f, common, rank) for f in first], pa.int64())],
                names=["id", "n", "node", "first", "last"])

    return texts.mapInArrow(run, f"id {id_type}, n long, node long, first array<long>, last long")


def set_hash(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view("i8"))


def _may_reach(a: str, b: str, percent: int):
    """Whether the sets of two nodes can be similar enough, from their sizes and
    their ``own`` shingles, which no other document has among its first ones.

    The node whose first shingles end earlier in the global order has none of
    its own shingles in common with the other: there they would be among the
    first too. So it shares at most the others."""
    earlier = F.when(F.col(f"{a}last") <= F.col(f"{b}last"), F.col(f"{a}n") - F.col(f"{a}own")).otherwise(
        F.col(f"{b}n") - F.col(f"{b}own"))
    most = F.least(earlier, f"{a}n", f"{b}n")
    return F.lit(100) * most >= F.lit(percent) * (F.col(f"{a}n") + F.col(f"{b}n") - most)


def _filter_words(nodes: DataFrame) -> np.ndarray:
    """A bit array of fixed size with the bits of the nodes' ids set."""
    nodes = nodes.select(F.xxhash64("least").alias("node"))
    bit = F.col("node").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    rows = (nodes.groupBy(F.shiftright(bit, 5).alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(node & 31 as int))")).alias("bits")).toArrow())
    out = np.zeros(1 << (FILTER_BITS - 5), dtype="i8")
    out[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return out


def fragments(texts: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``(node, head, tail)``: the shingle sets of ``nodes``, cut by hash range
    into a first fragment and the others. Texts are read again; a bit array
    keeps most of those that are not wanted back."""
    sent = texts.sparkSession.sparkContext.broadcast(_filter_words(nodes))
    limits = np.arange(1, FRAGMENTS, dtype="u8") * np.uint64(2**64 // FRAGMENTS)

    def run(batches):
        wanted = sent.value
        for batch in slices(batches):
            found, heads, tails = [], [], []
            low = batch.column(0).to_numpy() & ((1 << FILTER_BITS) - 1)
            asked = pa.array(wanted[low >> 5] >> (low & 31) & 1 == 1)
            for text in batch.column(1).filter(asked).to_pylist():
                s = shingle_set(text, words)
                head, *tail = (part.tobytes() for part in np.split(s, np.searchsorted(s, limits)))
                found.append(set_hash(s))
                heads.append(head)
                tails.append(tail)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(heads, pa.binary()),
                                              pa.array(tails, pa.list_(pa.binary()))], names=["node", "head", "tail"])

    return (texts.select(F.xxhash64("id"), "text").mapInArrow(run, "node long, head binary, tail array<binary>")
            .join(nodes, "node", "left_semi").dropDuplicates(["node"]))


def common(x: bytes, y: bytes) -> int:
    """Hashes that two sorted fragments have in common."""
    both = np.concatenate([np.frombuffer(x, "u8"), np.frombuffer(y, "u8")])
    both.sort()
    return int(np.count_nonzero(both[1:] == both[:-1]))


@F.pandas_udf(LongType())
def overlap(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([common(x, y) for x, y in zip(a, b)], dtype="int64")


def linked(pairs: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``, ``n_a``, ``n_b``) that reach the threshold."""
    def side(name, column):
        return parts.select(F.col("node").alias(name), F.col(column).alias(f"{column}_{name}"))

    def reaches(n):
        return 100 * n >= percent * (F.col("n_a") + F.col("n_b") - n)

    rest = F.least(F.col("n_a") - F.octet_length("head_a") / 8, F.col("n_b") - F.octet_length("head_b") / 8)
    near = (pairs.join(side("a", "head"), "a").join(side("b", "head"), "b")
            .withColumn("n", overlap("head_a", "head_b")).where(reaches(F.col("n") + rest))
            .select("a", "b", "n_a", "n_b", "n"))
    # One row per fragment, so that even long documents are compared in small steps.
    rest = (written(near, "pair-heads").join(side("a", "tail"), "a").join(side("b", "tail"), "b")
            .select("a", "b", "n_a", "n_b", "n", F.explode(F.arrays_zip("tail_a", "tail_b")).alias("part"))
            .withColumn("more", overlap("part.tail_a", "part.tail_b"))
            .groupBy("a", "b", "n_a", "n_b", "n").agg(F.sum("more").alias("more")))
    return rest.where(reaches(F.col("n") + F.col("more"))).select("a", "b")


def _clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    named = links.select(F.col("a").alias("name_a"), F.col("b").alias("name_b"))
    return connected_clusters(nodes.select(F.col("node").alias("name")), named).select(
        F.col("name").alias("node"), "cluster")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included. Null, empty and blank texts have no shingles and no links. Rows
    with the same id are separate documents; a null id is never the smallest
    unless all are null."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    described = written(describe(texts, words, percent), "shingle-sets")
    sets = written(described.where("n > 0").groupBy("node")
                   .agg(F.min("id").alias("least"), *[F.first(c).alias(c) for c in ("n", "first", "last")]), "set-classes")
    of_shingle = Window.partitionBy("shingle")
    entries = sets.select("node", "n", "least", "last", F.size("first").alias("compared"), F.explode("first").alias("shingle"))
    several = F.min("node").over(of_shingle) != F.max("node").over(of_shingle)
    shared = written(entries.withColumn("several", several).where("several").drop("several"), "shared-shingles")
    # A link's other document may be shorter and so need fewer shared shingles.
    enough = (shared.groupBy("node").agg(F.count("*").alias("found"), F.first("n").alias("n"), F.first("compared").alias("compared"))
              .where(F.col("found") >= least_shared(F.floor(F.col("n") * percent / 100))))
    by_own = of_shingle.orderBy("own", "node").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    node = F.struct("node", "n", "own", "last")
    shared = written(shared.join(enough.select("node", (F.col("compared") - F.col("found")).alias("own")), "node")
                     .select("shingle", "node", "n", "own", "last", "least", F.first(node).over(by_own).alias("hub"),
                             F.nth_value(node, 2).over(by_own).alias("second")).where("second is not null"), "near-shingles")
    nodes = written(shared.select("node", "least").distinct(), "near-nodes")
    parts = written(fragments(texts, nodes, words), "shingle-fragments")

    def pair(rows: DataFrame, other: str) -> DataFrame:
        swap = F.col("node") > F.col(f"{other}node")
        return (rows.where(F.col("node") != F.col(f"{other}node")).where(_may_reach("", other, percent))
                .select(F.least("node", f"{other}node").alias("a"), F.greatest("node", f"{other}node").alias("b"),
                        F.when(swap, F.col(f"{other}n")).otherwise(F.col("n")).alias("n_a"),
                        F.when(swap, F.col("n")).otherwise(F.col(f"{other}n")).alias("n_b")))

    links = written(linked(pair(shared, "hub.").unionByName(pair(shared, "second.")).distinct(), parts, percent), "near-links")
    clusters = written(_clusters(nodes, links), "near-clusters")

    marked = shared.select("shingle", "node", "n", "own", "last").join(clusters, "node")
    open_ones = marked.groupBy("shingle").agg(F.min("cluster").alias("c1"), F.max("cluster").alias("c2")).where("c1 != c2")
    marked = written(marked.join(open_ones.select("shingle"), "shingle"), "open-shingles")
    other = marked.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "n", "own", "last", "cluster")))
    across = marked.join(other, "shingle").where("node < other_node and cluster != other_cluster")
    across = (pair(across, "other_").groupBy("a", "b", "n_a", "n_b").count()
              .where(F.col("count") >= least_shared(F.least("n_a", "n_b"))).drop("count"))
    more = written(linked(across, parts, percent), "far-links")
    clusters = _clusters(nodes, links.unionByName(more))

    labels = sets.select("node", "least").join(clusters, "node", "left").withColumn("cluster", F.coalesce("cluster", "node"))
    labels = written(labels, "set-labels")
    least = labels.groupBy("cluster").agg(F.min("least").alias("component_id"))
    named = labels.join(least, "cluster").select("node", "component_id")
    return (described.join(named, "node", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
