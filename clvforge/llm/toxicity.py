"""Toxicity detection with a chain of linear classifiers.

The categories are predicted one after the other. Each category's model is a
logistic regression on the words and word beginnings of a text and on the
probabilities of the categories before it. In training, these probabilities
come from models fitted on other folds of the labelled documents, so that a
later model learns how far the earlier ones can be trusted on new texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.llm.shingles import slices
from clvforge.session import written

WORDS = re.compile(r"\w+|[^\w\s]+")
STEMS = (4, 5)
# The labelled sample is small: few partitions keep the many passes of a fit short.
FIT_PARTS = 4


def text_features(text: str | None) -> set[str]:
    """A text's words, and their beginnings, which stand for inflected forms."""
    words = set(WORDS.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) >= n} for n in STEMS))


@dataclass
class Chain:
    """Coefficients of the chain: one row of ``weights`` per category, over the
    ``vocabulary``; ``earlier[j, i]`` weighs category i in category j."""

    categories: list[str]
    vocabulary: list[str]
    weights: np.ndarray
    earlier: np.ndarray
    intercepts: np.ndarray

    def probabilities(self, linear: np.ndarray) -> np.ndarray:
        p = np.zeros_like(linear)
        for j in range(len(self.categories)):
            z = linear[:, j] + self.intercepts[j] + p[:, :j] @ self.earlier[j, :j]
            p[:, j] = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
        return p


def labelled_sample(docs: DataFrame, labels: DataFrame, categories: list[str], size: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, categories...)`` of at most ``size`` labelled documents.

    Labels are taken in the order of a hash of the id, so the choice is random
    but the same in every run. Rows with a null label are left out."""
    chosen = (labels.select(F.col(id_col).alias("id"), *(F.col(c).cast("double").alias(c) for c in categories))
              .dropna().dropDuplicates(["id"]).orderBy(F.xxhash64(F.lit("sample"), "id"))
              .limit(size))
    # At most ``size`` short rows, so that the texts stay where they are.
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")


def select_vocabulary(sample: DataFrame, categories: list[str], per_category: int, min_docs: int) -> list[str]:
    """The words and beginnings that tell most about each category: those with
    the highest chi-square among those in at least ``min_docs`` documents."""

    def count(batches):
        seen: dict[tuple, Counter] = defaultdict(Counter)
        for batch in batches:
            labels = zip(*(batch.column(c).to_pylist() for c in categories))
            for text, y in zip(batch.column("text").to_pylist(), labels):
                seen[y].update(text_features(text))
        for y, counts in seen.items():
            n = np.array(list(counts.values()), dtype="float64")
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(n), *(pa.array(n * v) for v in y)],
                                             names=names)

    names = ["feature", "docs", *(f"y{i}" for i in range(len(categories)))]
    schema = "feature string" + "".join(f", {n} double" for n in names[1:])
    counts = (sample.mapInArrow(count, schema).groupBy("feature").agg(*(F.sum(n).alias(n) for n in names[1:]))
              .where(F.col("docs") >= min_docs))
    counts = written(counts, "feature-counts")
    totals = sample.agg(F.count("*"), *(F.sum(c) for c in categories)).first()
    chosen: set[str] = set()
    for i in range(len(categories)):
        rate = (totals[i + 1] or 0) / max(totals[0], 1)
        gain = (F.col(f"y{i}") - F.col("docs") * rate) ** 2 / F.col("docs")
        chosen |= {r["feature"] for r in counts.orderBy(F.desc(gain), "feature").limit(per_category).collect()}
    return sorted(chosen)


def train(docs: DataFrame, labels: DataFrame, categories: list[str], sample_size: int = 20_000,
          per_category: int = 2_000, min_docs: int = 3, folds: int = 3, id_col: str = "doc_id",
          text_col: str = "text") -> Chain | None:
    """Fit the chain on at most ``sample_size`` labelled documents; None when
    no document is labelled."""
    sample = written(labelled_sample(docs, labels, categories, sample_size, id_col, text_col), "labelled")
    vocabulary = select_vocabulary(sample, categories, per_category, min_docs)
    if not vocabulary:
        return None
    known = set(vocabulary)

    @F.udf("array<string>")
    def present(text):
        return sorted(known & text_features(text))

    vectors = CountVectorizerModel.from_vocabulary(vocabulary, "present", "words")
    fold = F.pmod(F.xxhash64(F.lit("fold"), "id"), F.lit(folds))
    rows = written(vectors.transform(sample.withColumn("present", present("text")))
                   .select("id", "words", fold.alias("fold"), *categories).coalesce(FIT_PARTS), "labelled-vectors")
    n, v = len(categories), len(vocabulary)
    chain = Chain(categories, vocabulary, np.zeros((n, v)), np.zeros((n, n)), np.zeros(n))
    for j, category in enumerate(categories):
        before = [f"p_{c}" for c in categories[:j]]
        input_rows = VectorAssembler(inputCols=["words", *before], outputCol="features").transform(rows)
        fit = LogisticRegression(featuresCol="features", labelCol=category, regParam=1e-3, maxIter=30,
                                 tol=1e-4, standardization=False).fit
        model = fit(input_rows)
        coefficients = model.coefficients.toArray()
        chain.weights[j], chain.earlier[j, :j], chain.intercepts[j] = coefficients[:v], coefficients[v:], model.intercept
        if j + 1 < n:
            unseen = [fit(input_rows.where(F.col("fold") != f)).transform(input_rows.where(F.col("fold") == f))
                      for f in range(folds)]
            predicted = unseen[0]
            for part in unseen[1:]:
                predicted = predicted.unionByName(part)
            rows = written(predicted.select(*rows.columns, vector_to_array("probability")[1].alias(f"p_{category}"))
                           .coalesce(FIT_PARTS), "labelled-chain")
    return chain


class Scorer:
    """Probabilities of texts per category. A null text has only the intercepts."""

    def __init__(self, chain: Chain):
        self.chain = chain
        self.at = {f: i for i, f in enumerate(chain.vocabulary)}
        self.known, self.weights = frozenset(self.at), chain.weights.T

    def of_texts(self, texts: list[str | None]) -> np.ndarray:
        linear = np.zeros((len(texts), len(self.chain.categories)))
        for row, text in enumerate(texts):
            present = text_features(text) & self.known
            if present:
                linear[row] = self.weights[sorted(map(self.at.__getitem__, present))].sum(axis=0)
        return self.chain.probabilities(linear)


def score(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, p_<category>...)``: each document's probability per category.

    Whole texts are read. A null or empty text has only the intercepts."""
    names = ["id", *(f"p_{c}" for c in chain.categories)]
    id_type = docs.schema[id_col].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def predict(batches):
        scorer = Scorer(sent.value)
        for batch in batches:
            p = scorer.of_texts(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in p.T)], names=names)

    schema = ", ".join([f"id {id_type}", *(f"`{n}` double" for n in names[1:])])
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(predict, schema)
            .withColumnRenamed("id", id_col))


def drop_toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5,
                         categories: tuple[str, ...] = ("quality", "toxic"), text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that ``toxic_documents`` does not list, with all
    their columns.

    Each row is judged by its own text in the pass that reads it, so repeated
    and null ids make no difference and texts are never shuffled."""
    chain = train(docs, labels, list(categories), text_col=text_col, **options)
    if chain is None:
        return docs
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def keep(batches):
        scorer = Scorer(sent.value)
        for batch in slices(batches):
            p = scorer.of_texts(batch.column(text_col).to_pylist())
            yield batch.filter(pa.array(p[:, -1] < threshold))

    return docs.mapInArrow(keep, docs.schema)


def toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5,
                    categories: tuple[str, ...] = ("quality", "toxic"), **options) -> DataFrame:
    """``(id, p_<category>...)`` of the documents whose probability for the
    last category is at least ``threshold``. Without any labelled document
    nothing is known to be toxic, and the result is empty.

    Rows are judged one by one: repeated rows repeat, null ids stay."""
    chain = train(docs, labels, list(categories), **options)
    if chain is None:
        n, v = len(categories), 0
        chain = Chain(list(categories), [], np.zeros((n, v)), np.zeros((n, n)), np.full(n, -np.inf))
    where = {k: v for k, v in options.items() if k in ("id_col", "text_col")}
    return score(docs, chain, **where).where(F.col(f"p_{categories[-1]}") >= threshold)
