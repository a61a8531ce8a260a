"""Token counts and packing against the tokenizer libraries."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from clvforge.llm.packing import pack, pack_documents, plan_runs, sequences, token_pieces
from clvforge.llm.token_counts import count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
PIECE_MODEL = os.path.join(FOLDER, "piece_bpe_32k.model")
BYTE_BPE = os.path.join(FOLDER, "byte_bpe_50k.json")
PARTS = ["a", "the", " ", "  ", "\n", "\t", "▁", "\r\n", "é", "é", "<s>", "</s>", "<|endoftext|>", "中文", "😀",
         "\x00", "\xa0", "　", "12", ".", "'s", "\x1c", "ing", "Ａ"]


def odd_texts(seed: int, n: int) -> list:
    rng = random.Random(seed)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(n)]
    return [*texts, None, "", "word " * 9000, "x" * 5000, *texts[:5]]


def table(spark, texts):
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, id string")


def test_counts_equal_the_library(spark):
    texts = odd_texts(1, 400)
    model = sentencepiece.SentencePieceProcessor(model_file=PIECE_MODEL)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(table(spark, texts), PIECE_MODEL).collect()}
    assert got == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)}


def test_empty_tables(spark):
    assert count_tokens(table(spark, []), PIECE_MODEL).count() == 0
    assert pack_documents(table(spark, []), BYTE_BPE, 2, 64).count() == 0


def test_pieces_are_whole_gapless_and_hold_the_library_ids(spark):
    texts, capacity = odd_texts(2, 500), 64
    library = Tokenizer.from_file(BYTE_BPE)
    rows = defaultdict(list)
    bins = defaultdict(list)
    for r in pack_documents(table(spark, texts), BYTE_BPE, 2, capacity).collect():
        rows[r["doc_id"]].append(r)
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids + [2]
        own = sorted(rows[i], key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own)))
        assert len(own) == -(-len(ids) // capacity) and all(r["length"] == capacity for r in own[1:])
        at = 0
        for r in own:
            part = np.array(ids[at:at + r["length"]], dtype="<u4")
            assert (r["start"], r["ids_crc32"]) == (at, zlib.crc32(part.tobytes()))
            at += r["length"]
        assert at == len(ids)
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity


def test_sequences_hold_the_packed_ids(spark):
    docs = table(spark, ["one two three", "four", None, "five six"])
    pieces = token_pieces(docs, BYTE_BPE, 2, 16, keep_ids=True).cache()
    rows = sequences(pack(pieces, 16)).collect()
    assert sorted(i for r in rows for i in r["token_ids"]) == sorted(i for p in pieces.collect() for i in p["token_ids"])
    assert all(len(r["token_ids"]) <= 16 for r in rows)


@pytest.mark.parametrize("seed", range(30))
def test_plan_uses_few_sequences(seed):
    rng = random.Random(seed)
    capacity = 100
    counts = {s: rng.randint(0, 40) for s in rng.sample(range(1, 101), rng.randint(1, 60))}
    runs = plan_runs(counts, capacity)
    fill = defaultdict(int)
    for length, n in counts.items():
        own = sorted(r for r in runs.tolist() if r[0] == length)
        ends = [r[1] for r in own[1:]] + [n]
        for (_, first_rank, first, each, _), end in zip(own, ends):
            for nth in range(end - first_rank):
                fill[first + nth // each] += length
    total = sum(s * n for s, n in counts.items())
    large = [s for s, n in counts.items() for _ in range(n) if 2 * s > capacity]
    assert sum(fill.values()) == total and max(fill.values(), default=0) <= capacity
    assert len(fill) <= 11 / 9 * max(-(-total // capacity), len(large)) + 1
