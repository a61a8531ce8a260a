"""Elias-Fano sequences, and token files read back against the library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from clvforge.llm.token_files import EliasFano, TokenFile, WordIds, read_token_files, write_token_files

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5], [2**40], [0, 2**40], [3] * 2000, list(range(3000))])
def test_select_gives_every_value(values):
    stored = EliasFano.encode(np.array(values, dtype="i8")).to_bytes()
    read, end = EliasFano.read(np.frombuffer(b"12345678" + stored, "u1"), 8)
    assert end == len(stored) + 8 and len(read) == len(values)
    assert read.select(np.arange(len(values))).tolist() == values


def test_random_sequences_and_their_size():
    rng = np.random.default_rng(5)
    for top in (10, 10**4, 10**9):
        values = np.sort(rng.integers(0, top, 5000))
        stored = EliasFano.encode(values)
        at = rng.integers(0, 5000, 300)
        assert stored.select(at).tolist() == values[at].tolist()
        assert len(stored.to_bytes()) * 8 < 5000 * (3.5 + np.log2(top / 5000 + 1)) + 1024


def odd_texts():
    rng = random.Random(2)
    parts = ["Word", " ", "\n", "\t", "\xa0", "\x1c", "\x85", "\u2028", "\xe9", "e\u0301", "\u0301", "ΟΔΟΣ", "\u0130",
             "don't", "12", "!?", "<|endoftext|>", "<|END", "字", "ß", "x" * 500]
    return [None, "", " ", "\u0301a", *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(150))]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_files_hold_what_the_library_gives(spark, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    rows = [(3 * i - 20, text, b"x") for i, text in enumerate(odd_texts())]
    rows += [(None, "no id", b"x"), (None, None, b"x"), (7, "twice", b"x"), (7, "twice", b"x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary").repartition(5)
    out = write_token_files(docs, path, 2, str(tmp_path / "ids"), file_ids=300)

    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    got = [(*r[:3], np.frombuffer(r[3], "<u4").tolist()) for r in read_token_files(spark, out).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected

    files = [TokenFile(np.memmap(f, dtype="u1", mode="r")) for f in (tmp_path / "ids").glob("part-*")]
    assert len(files) > 3
    by_place = {r[1]: r for r in expected}
    for file in files:
        place = file.start
        for at in range(len(file)):
            doc_id, _, n, ids = by_place[place]
            assert file.doc_id(at) == doc_id and file.document(at).tolist() == ids
            place += n


def test_plain_words_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORDS)
    library, words = Tokenizer.from_file(path), WordIds(open(path, encoding="utf-8").read())
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 12))) + rng.choice(["", ".", ",", "..."])
                      for _ in range(200)) for _ in range(100)]
    assert words.plain is not None
    for text, ids in zip(texts, words.of_texts(texts)):
        assert np.frombuffer(ids, "<u2").tolist() == library.encode(text, add_special_tokens=False).ids


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    out = write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORDS), 2, str(tmp_path / "ids"))
    assert read_token_files(spark, out).collect() == []
