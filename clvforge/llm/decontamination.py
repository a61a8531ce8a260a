"""Finding documents that contain benchmark items, word for word or reworded.

Benchmark items are passages in a latent space: words are weighted by their
rarity among all documents, and a randomised singular value decomposition of
the items' word weights gives the space. Every stretch of every document is
projected into it and compared with the items by cosine. What comes close is
checked word by word: the longest common subsequence must cover most of the
item, and part of its last sentence, which holds the answer. Items that stand
in a document word for word are also looked up by their rarest word, so they
are found however many items share the space.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.llm.shingles import slices

WORDS = re.compile(r"\w+")
STRIDE = 16
SEED = 11
ITEMS_AT_ONCE = 4096


def words_of(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def document_frequency(docs: DataFrame, vocabulary: set[str]) -> tuple[int, dict[str, int]]:
    """The number of documents, and of those with each word of ``vocabulary``."""

    def count(batches):
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                seen.update(vocabulary.intersection(words_of(text)))
            seen[""] = len(batch)
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                             names=["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {r["word"]: r["n"] for r in rows}
    return found.pop("", 0), found


def latent_space(passages: DataFrame, weights: dict[str, float], rank: int) -> np.ndarray:
    """An orthonormal basis (words by ``rank``) of the space that the passages'
    weighted words span, by randomised range finding with one power step: every
    task adds up its share of ``A'A`` times a random matrix."""
    at = {w: i for i, w in enumerate(weights)}
    weight = np.array(list(weights.values()))
    rank = min(rank, len(at))

    def project(batches):
        total = np.zeros((len(at), rank))
        start = np.random.default_rng(SEED).normal(size=(len(at), rank))
        for batch in batches:
            for text in batch.column(0).to_pylist():
                ids = np.array([at[w] for w in words_of(text) if w in at], dtype="int64")
                if len(ids):
                    ids, n = np.unique(ids, return_counts=True)
                    row = n * weight[ids]
                    row = row / np.linalg.norm(row)
                    total[ids] += np.outer(row, row @ start[ids])
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(list(total[rows]), pa.list_(pa.float64()))], names=["word", "row"])

    parts = passages.select("text").mapInArrow(project, "word long, row array<double>")
    rows = (parts.select("word", F.posexplode("row").alias("i", "x")).groupBy("word", "i").agg(F.sum("x").alias("x"))).toArrow()
    total = np.zeros((len(at), rank))
    total[rows.column(0).to_numpy(), rows.column(1).to_numpy()] = rows.column(2).to_numpy()
    left, size, _ = np.linalg.svd(total, full_matrices=False)
    return left[:, size > 1e-9 * size.max(initial=1e-300)]


def common_words(a: list[str], b: list[str]) -> list[int]:
    """Positions in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    best = np.zeros((len(a) + 1, len(b) + 1), dtype="int32")
    right = np.array(b, dtype=object)
    for i, word in enumerate(a):
        row = np.maximum(best[i, 1:], np.where(right == word, best[i, :-1] + 1, 0))
        best[i + 1, 1:] = np.maximum.accumulate(row)
    found, i, j = [], len(a), len(b)
    while i and j:
        if best[i, j] == best[i - 1, j]:
            i -= 1
        elif best[i, j] == best[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.append(i)
    return found


def contains_item(item: list[str], answer: int, passage: list[str], share: float) -> bool:
    """Whether ``passage`` has at least ``share`` of the item's words in order,
    and half that share of the words from position ``answer`` on."""
    found = common_words(item, passage)
    late = sum(i >= answer for i in found)
    return len(found) >= share * len(item) and late >= share / 2 * (len(item) - answer)


def doubled(sums: np.ndarray, step: int) -> np.ndarray:
    """Sums over stretches twice as long, from sums over ``step`` blocks from each block on."""
    out = sums.copy()
    out[:-step] += sums[step:]
    return out


def benchmark_search(texts: DataFrame, benchmark: DataFrame, share: float, cosine: float, rank: int, max_items: int):
    """A function that lists the benchmark items in each of a list of texts;
    None when there is nothing to find. ``texts`` gives the words' rarity."""
    items = [(r["item_id"], r["text"]) for r in
             benchmark.select("item_id", "text").where("text is not null").limit(max_items + 1).collect()]
    if len(items) > max_items:
        raise ValueError(f"more than {max_items} benchmark items; search for them in parts")
    items = [(i, t, words_of(t)) for i, t in items if len(words_of(t)) >= 5]
    if not items:
        return None
    n, found = document_frequency(texts, set().union(*(w for *_, w in items)))
    # Words in over a tenth of the documents say little and would cost most.
    weights = {w: float(np.log((n + 1) / (found.get(w, 0) + 1)) + 1) for w in sorted(set().union(*(w for *_, w in items)))
               if found.get(w, 0) <= max(0.1 * n, 5)}
    at = {w: i for i, w in enumerate(weights)}
    basis = latent_space(benchmark.where("text is not null"), weights, rank)
    weight = np.array(list(weights.values()))
    vectors = basis * weight[:, None]
    targets, lengths_squared = np.zeros((len(items), basis.shape[1])), np.zeros(len(items))
    for i, (*_, w) in enumerate(items):
        ids, times = np.unique([at[x] for x in w if x in at], return_counts=True)
        if len(ids):
            ids = ids.astype("int64")
            targets[i] = times @ vectors[ids]
            lengths_squared[i] = ((times * weight[ids]) ** 2).sum()
    # Scaled so that an item scores 1 with itself, however little of it the space holds.
    targets /= np.maximum((targets ** 2).sum(axis=1, keepdims=True), 1e-12)
    inverse = 1 / np.sqrt(np.maximum(lengths_squared, 1e-12))
    answers = [len(w) - len(words_of(re.split(r"[.?!\n]\s*(?=\S)", t.strip())[-1])) for _, t, w in items]
    # A stretch of an item's own length holds it wherever it starts.
    own = np.array([max(32, 2 ** int(np.ceil(np.log2(len(w) + STRIDE - 1)))) for *_, w in items])
    lengths = sorted({32, 64, *own.tolist()})
    # Each item's rarest word, with the words before it: where it occurs, the item may stand word for word.
    rarest: dict[str, list[tuple[int, int]]] = {}
    for i, (*_, w) in enumerate(items):
        word = min(w, key=lambda x: found.get(x, 0))
        rarest.setdefault(word, []).append((i, w.index(word)))
    sent = texts.sparkSession.sparkContext.broadcast((items, at, vectors.astype("f4"), targets.astype("f4"), answers,
                                                      weight ** 2, inverse.astype("f4"), own, rarest))

    def search(texts: list[str | None]) -> list[list[int]]:
        items, at, vectors, targets, answers, sizes, inverse, own, rarest = sent.value
        found = []
        for text in texts:
            words = words_of(text)
            matched = {i for p, w in enumerate(words) if w in rarest for i, before in rarest[w]
                       if p >= before and words[p - before:p - before + len(items[i][2])] == items[i][2]}
            which = np.fromiter((at.get(w, -1) for w in words), "int64", len(words))
            where = np.flatnonzero(which >= 0)
            which, block = which[where], where // STRIDE
            blocks = -(-len(words) // STRIDE)
            first = np.flatnonzero(np.diff(block, prepend=-1))
            sums = np.zeros((blocks, vectors.shape[1]), "f4")
            if len(where):
                sums[block[first]] = np.add.reduceat(vectors[which], first, axis=0)
            squares = np.bincount(block, sizes[which], blocks)
            for start in range(0, len(items) if len(where) else 0, ITEMS_AT_ONCE):
                part = slice(start, start + ITEMS_AT_ONCE)
                scores, size, width = sums @ targets[part].T, squares, STRIDE
                for length in lengths:
                    while width < length:
                        scores, size = doubled(scores, width // STRIDE), doubled(size, width // STRIDE)
                        width *= 2
                    starts = max(-(-(len(words) - length) // STRIDE), 0) + 1
                    # The stretch's length against the item's. A longer stretch of the item's
                    # own length may hold it among other words, so there the item's counts.
                    least = np.sqrt(np.where(size > 0, size, np.inf)[:starts]).astype("f4")[:, None] * inverse[part]
                    np.minimum(least, 1, out=least, where=own[part] == length)
                    for s, i in zip(*np.nonzero(scores[:starts] >= cosine * least)):
                        i += start
                        if i in matched:
                            continue
                        passage = words[s * STRIDE:s * STRIDE + length]
                        if (sum(map(set(passage).__contains__, items[i][2])) >= share * len(items[i][2])
                                and contains_item(items[i][2], answers[i], passage, share)):
                            matched.add(int(i))
            found.append(sorted(items[i][0] for i in matched))
        return found

    return search


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, share: float = 0.6, cosine: float = 0.5,
                           rank: int = 128, max_items: int = 100_000, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``(id, item_ids)`` of the documents that contain benchmark items.

    Whole texts are searched. Null and empty texts, and items with fewer than
    five words, match nothing. Rows are judged one by one: repeated rows
    repeat, null ids stay. The benchmark is sent to every task, so more than
    ``max_items`` items raise an error: search for them in parts."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, item_ids array<long>"
    search = benchmark_search(texts, benchmark, share, cosine, rank, max_items)
    if search is None:
        return docs.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)

    def find(batches):
        for batch in batches:
            hits = search(batch.column(1).to_pylist())
            rows = pa.array([row for row, hit in enumerate(hits) if hit], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), pa.array([h for h in hits if h], pa.list_(pa.int64()))],
                                             names=["id", "item_ids"])

    return texts.mapInArrow(find, schema).withColumnRenamed("id", id_col)


def drop_contaminated_documents(docs: DataFrame, benchmark: DataFrame, share: float = 0.6, cosine: float = 0.5,
                                rank: int = 128, max_items: int = 100_000, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without benchmark items, with all their columns.

    As in ``contaminated_documents``, but rows are dropped in the pass that
    reads them, so repeated and null ids make no difference."""
    search = benchmark_search(docs.select(F.col(text_col).alias("text")), benchmark, share, cosine, rank, max_items)
    if search is None:
        return docs

    def keep(batches):
        for batch in slices(batches):
            yield batch.filter(pa.array([not hit for hit in search(batch.column(text_col).to_pylist())], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
