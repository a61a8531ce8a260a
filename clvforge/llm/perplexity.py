"""Text quality by the perplexity of a word model.

An interpolated Kneser-Ney model of word pairs with modified discounts is
counted over all trusted documents but a third, which are held back to set the
limits. A document is kept when its perplexity lies within what nearly all
held-back documents of its language reach.

The logarithm of a word's probability is a sum of three numbers: one for the
word, one for the word before it, and one for the pair. Numbers that the model
does not hold are 0 (after moving rare words to 0). So the model is one table
from 64-bit keys to numbers, and its shards can be joined to the documents one
after the other, each adding to every document's sum. Shards are sent to the
tasks in groups of a bounded size, and texts are never shuffled.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvforge.llm.bits import among, bit_array
from clvforge.llm.shingles import mix, slices, word_hashes
from clvforge.session import written

# A pair must occur so often to have a number of its own.
MIN_PAIRS = 2
# Table rows sent to the tasks at once (12 bytes each).
PASS_ROWS = 5_000_000
HELD_BACK = 3


def pair_keys(text: bytes) -> np.ndarray:
    """A key per word: the word before it in the upper half (1 before the
    first), itself in the lower half. Neither half is 0."""
    words = (mix(word_hashes(text)) >> np.uint64(32)) | np.uint64(2)
    before = np.concatenate([np.ones(min(len(words), 1), "u8"), words[:-1]])
    return before << np.uint64(32) | words


def count_pairs(texts: DataFrame) -> DataFrame:
    """``(before, word, n)`` over every row of ``texts``."""
    def count(batches):
        for batch in slices(batches, 2000):
            keys = [pair_keys(t or b"") for t in batch.column(0).to_pylist()]
            found, n = np.unique(np.concatenate([np.empty(0, "u8"), *keys]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view("i8")), pa.array(n)], names=["key", "n"])

    counts = (texts.select(F.col("text").cast("binary")).mapInArrow(count, "key long, n long")
              .groupBy("key").agg(F.sum("n").alias("n")))
    return written(counts.select(F.shiftrightunsigned("key", 32).alias("before"),
                                 F.col("key").bitwiseAND(F.lit(0xFFFFFFFF)).alias("word"), "n"), "word-pairs")


def discounts(counts: DataFrame, least: int = 1) -> Column:
    """What modified Kneser-Ney smoothing takes off the count ``n``. Counts
    below ``least`` are taken off whole."""
    seen = dict(counts.where("n <= 4").groupBy("n").count().collect())
    n = [seen.get(i, 0) for i in range(1, 5)]
    y = n[0] / max(n[0] + 2 * n[1], 1)
    cut = [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.05), i + 0.95) if n[i] else 0.5 for i in range(3)]
    return (F.when(F.col("n") < least, F.col("n")).when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1])
            .otherwise(cut[2]).cast("double"))


def train(texts: DataFrame) -> tuple[DataFrame, float] | None:
    """``(key, value)`` rows of the model and the logarithm of an unknown
    word's probability; None without any word."""
    pairs = count_pairs(texts)
    words = written(pairs.groupBy("word").agg(F.count("*").alias("n")), "word-continuations")
    total, known = words.agg(F.sum("n"), F.count("*")).first()
    if not known:
        return None
    off = discounts(words)
    rest = words.agg(F.sum(off)).first()[0] / (known + 1)
    words = words.select("word", ((F.col("n") - off + rest) / total).alias("p"))
    off = discounts(pairs, MIN_PAIRS)
    before = written(pairs.groupBy("before").agg(F.sum("n").alias("total"), F.sum(off).alias("left")), "word-contexts")
    kept = (pairs.where(F.col("n") >= MIN_PAIRS).withColumn("more", F.col("n") - off)
            .join(before, "before").join(words, "word"))
    unknown = float(np.log(rest / total))
    table = [words.select(F.col("word").alias("key"), (F.log("p") - unknown).alias("value")),
             before.select(F.shiftleft("before", 32).alias("key"), F.log(F.col("left") / F.col("total")).alias("value")),
             kept.select((F.shiftleft("before", 32) + F.col("word")).alias("key"),
                         F.log1p(F.col("more") / (F.col("left") * F.col("p"))).alias("value"))]
    return written(reduce(DataFrame.unionByName, table).withColumn("value", F.col("value").cast("float")), "word-model"), unknown


def look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The numbers of ``keys`` among the sorted ``known`` ones, else 0. Asked in
    order, neighbours are found near each other in memory."""
    order = np.argsort(keys)
    asked = keys[order]
    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    out = np.empty(len(keys), dtype="f8")
    out[order] = np.where(known[at] == asked, values[at], np.float32(0))
    return out


def perplexities(texts: DataFrame, table: DataFrame, unknown: float) -> DataFrame:
    """``(place, id, lang, perplexity)`` for every row of ``texts``; null for
    a text without words."""
    groups = -(-table.count() // PASS_ROWS)
    texts = texts.select(F.monotonically_increasing_id().alias("place"), "id", "lang", F.col("text").cast("binary").alias("text"))
    names = ["place", "id", "lang", "n", "total"]

    def one_pass(number: int) -> DataFrame:
        rows = table.where(F.pmod(F.xxhash64("key"), F.lit(groups)) == number).toArrow().sort_by("key")
        sent = texts.sparkSession.sparkContext.broadcast((rows["key"].to_numpy(), rows["value"].to_numpy()))

        def add_up(batches):
            known, values = sent.value
            for batch in slices(batches):
                texts = [pair_keys(text or b"").view("i8") for text in batch.column(3).to_pylist()]
                keys = np.concatenate([np.empty(0, "i8"), *texts])
                word = keys & 0xFFFFFFFF
                sums = np.cumsum(sum(look_up(k, known, values) for k in (word, keys - word, keys)))
                ends = np.cumsum([len(t) for t in texts], dtype="i8")
                total = np.diff(np.concatenate([[0.0], sums])[ends], prepend=0.0)
                n = np.array([len(t) for t in texts], dtype="i8")
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(n), pa.array(total)],
                                                 names=names)

        id_type, lang_type = (texts.schema[c].dataType.simpleString() for c in ("id", "lang"))
        return texts.mapInArrow(add_up, f"place long, id {id_type}, lang {lang_type}, n long, total double")

    sums = reduce(DataFrame.unionByName, map(one_pass, range(groups)))
    if groups > 1:  # the same files are read in the same places each time
        sums = sums.groupBy(*names[:4]).agg(F.sum("total").alias("total"))
    return sums.select("place", "id", "lang", F.when(F.col("n") > 0, F.exp(-F.col("total") / F.col("n") - unknown)).alias("perplexity"))


def trusted_texts(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in ``ids``. A bit array leaves most
    others out before the join."""
    sent = texts.sparkSession.sparkContext.broadcast(bit_array(ids.select(F.xxhash64("id").alias("value"))))

    def likely(batches):
        for batch in batches:
            yield batch.filter(pa.array(among(batch.column("hashed").to_numpy(), sent.value)))

    hashed = texts.withColumn("hashed", F.xxhash64("id"))
    return hashed.mapInArrow(likely, hashed.schema).drop("hashed").join(ids, "id", "left_semi")


def fluent_documents(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, id_col: str = "doc_id",
                     text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``(id, lang, perplexity)`` of the documents to keep.

    ``trusted`` holds the ids of trusted documents. A language's limit is the
    given quantile of its held-back trusted documents' perplexity; a language
    without any takes the quantile over all. Texts without words are not kept,
    and without trusted text nothing is. Repeated rows are judged one by one."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    ids = written(trusted.select(F.col(id_col).alias("id")).where("id is not null").distinct(), "trusted-ids")
    held_back = F.pmod(F.xxhash64(F.lit("held back"), "id"), F.lit(HELD_BACK)) == 0
    model = train(trusted_texts(texts, ids.where(~held_back)).select("text"))
    scored = None if model is None else written(perplexities(texts, *model), "perplexities")
    if scored is None:
        return texts.limit(0).select(F.col("id").alias(id_col), F.col("lang").alias(lang_col), F.lit(0.0).alias("perplexity"))
    known = scored.join(ids.where(held_back), "id", "left_semi")
    limit = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    limits = written(known.groupBy(F.col("lang").alias("of_lang")).agg(limit.alias("own")), "perplexity-limits")
    overall = known.agg(limit).first()[0]
    return (scored.join(limits, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
            .where(F.col("perplexity") <= F.coalesce("own", F.lit(overall).cast("double")))
            .select(F.col("id").alias(id_col), F.col("lang").alias(lang_col), "perplexity"))
