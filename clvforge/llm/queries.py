"""Ready-made jobs over a folder of corpus tables.

Each takes ``(spark, tables_dir)``, applies one operator to the whole
``documents`` or ``embeddings`` table, and returns digests of its results.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.llm.decontamination import contaminated_documents
from clvforge.llm.line_dedup import drop_frequent_lines
from clvforge.llm.merkle import build_manifest, row_hash, verify
from clvforge.llm.ngram_join import similar_documents
from clvforge.llm.packing import pack_documents
from clvforge.llm.paragraphs import repeated_paragraphs
from clvforge.llm.perplexity import fluent_documents
from clvforge.llm.repeated_text import drop_repeated_text
from clvforge.llm.resampling import resample
from clvforge.llm.token_counts import count_tokens
from clvforge.llm.token_files import read_token_files, write_token_files
from clvforge.llm.top_k import top_k
from clvforge.llm.toxicity import toxic_documents
from clvforge.sources.sinks import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
END_ID = 2
CONTEXT = 4096


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    return (count_tokens(table(spark, tables_dir, "documents"), tokenizer(PIECE_MODEL))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document piece in sequences of 1,024 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer(BYTE_BPE), END_ID, 1024)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return similar_documents(table(spark, tables_dir, "documents"), words=4, percent=85)


def frequent_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped per document because at least ten documents hold them."""
    kept = drop_frequent_lines(table(spark, tables_dir, "documents"), min_docs=10, min_chars=1)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxic_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents judged toxic, with their probability per category."""
    return toxic_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = table(spark, tables_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items' ids."""
    return contaminated_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def fluent_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that read like the trusted ones of their language."""
    trusted = table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0")
    return fluent_documents(table(spark, tables_dir, "documents"), trusted)


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed per document because an earlier one holds the same 50 bytes."""
    kept = drop_repeated_text(table(spark, tables_dir, "documents"), length=50)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def paragraph_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paragraphs that several documents hold, exactly or nearly."""
    return repeated_paragraphs(table(spark, tables_dir, "documents"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document checked against the dataset's root hash, after every
    other one, chosen by the checksum of its id, has lost its line breaks."""
    def leaf(text: Column) -> Column:
        return row_hash([F.col(c) for c in ("doc_id", "source", "lang", "n_chars")] + [text])

    cut = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    found = F.when(cut, leaf(F.replace("text", F.lit("\n"))))
    return verify(build_manifest(table(spark, tables_dir, "documents"), leaf(F.col("text")), found))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place and checksum of every document's token ids, read back from
    the binary files that this writes."""
    docs = table(spark, tables_dir, "documents")
    path = write_token_files(docs, tokenizer(WORD_BPE), END_ID, scratch_path(spark, "token-files"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn for their likeness to the benchmark."""
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), percent=5)
