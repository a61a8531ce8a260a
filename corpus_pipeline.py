"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but
the last return the columns of ``documents``, so that stages can be run and
inspected one by one; ``run`` writes each result as Parquet and reads it again
for the next stage, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.llm.decontamination import drop_contaminated_documents
from clvforge.llm.line_dedup import drop_frequent_lines
from clvforge.llm.ngram_join import similar_documents
from clvforge.llm.packing import pack_documents
from clvforge.llm.queries import BYTE_BPE, END_ID, table, tokenizer
from clvforge.llm.toxicity import drop_toxic_documents
from clvforge.session import written


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents judged toxic go."""
    return drop_toxic_documents(docs, table(spark, tables_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines that ten or more documents share go from every text, and documents
    of which nothing but white space is left go altogether.

    Copies share all their lines, so many copies of a text would go together.
    Of each group of near copies, the document with the smallest id therefore
    loses only the lines that ten or more documents share when each group
    counts once."""
    row = F.struct(*docs.columns).alias("row")
    cut = drop_frequent_lines(docs.select(row, "text"), min_docs=10, id_col="row")
    shortened = written(cut.where("n_dropped > 0").select("row.doc_id", "row.text"), "shortened-texts")
    groups = similar_documents(shortened, words=5, percent=80).select("doc_id", "component_id")
    copies = written(groups.where("doc_id != component_id"), "copies-of-lines")
    first = written(copies.select(F.col("component_id").alias("doc_id")).distinct(), "first-copies")
    whole = drop_frequent_lines(docs.join(first, "doc_id", "left_semi").select(row, "text"), min_docs=10, id_col="row",
                                counted=without(docs, copies))
    cut = cut.withColumn("doc_id", F.col("row.doc_id")).join(first, "doc_id", "left_anti").select(whole.columns).unionByName(whole)
    length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
    others = [F.col(f"row.{c}") for c in docs.columns if c not in ("text", "n_chars")]
    return (cut.where("n_dropped = 0 or text rlike '[^ \\\\t-\\\\r]'")
            .select(*others, "text", length.cast(docs.schema["n_chars"].dataType).alias("n_chars")).select(docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays."""
    return without(docs, similar_documents(docs, words=5, percent=80).where("doc_id != component_id"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items go."""
    return drop_contaminated_documents(docs, table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each document's pieces in sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer(BYTE_BPE), END_ID, 1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
