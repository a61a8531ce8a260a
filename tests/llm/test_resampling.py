"""Resampling against a plain computation with a regular expression."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from clvforge.llm import resampling
from clvforge.llm.resampling import nth_key, resample


def runs(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(docs, target, percent, min_words, buckets):
    def count(texts):
        return Counter(zlib.crc32(r.encode()) % buckets for t in texts for r in runs(t)[1])

    s, t = count(text for _, text in docs), count(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    out = []
    for doc_id, text in docs:
        words, found = runs(text)
        weight = sum(gain[zlib.crc32(r.encode()) % buckets] for r in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((doc_id, len(found), weight, score, len(words) >= min_words))
    able = sorted((r for r in out if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    drawn = len(able) * percent // 100
    rest = able[drawn:] + [r for r in out if not r[4]]
    return sorted([(*r[:4], i + 1) for i, r in enumerate(able[:drawn])] + [(*r[:4], None) for r in rest], key=str)


def odd_docs():
    rng = random.Random(4)
    words = ["The", "CAT", "sat", "é", "É", "on2", "mat", "字", "x" * 70, "y" * 200, "a_b", "don't"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "\n", "-", "  ", "\xa0"]) for _ in range(rng.randint(0, 40)))
             for _ in range(300)]
    return [*enumerate(texts), (None, texts[3] * 5), (400, None), (401, ""), (7, texts[9]), (7, texts[9]), (402, "word " * 30000)]


@pytest.mark.parametrize("last_keys", [10_000, 5])
def test_equals_plain_computation(spark, monkeypatch, last_keys):
    monkeypatch.setattr(resampling, "LAST_KEYS", last_keys)
    docs, target = odd_docs(), ["The cat sat on2 the mat", None, "", "字 字"]
    rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(rows, wanted, percent=20, min_words=10, buckets=500)
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, target, 20, 10, 500)


def test_nothing_to_draw(spark):
    docs = spark.createDataFrame([(1, "few words")], "doc_id long, text string")
    assert [tuple(r)[4] for r in resample(docs, docs).collect()] == [None]
    assert resample(docs.limit(0), docs.limit(0)).collect() == []


def test_nth_key_with_many_ties(spark, monkeypatch):
    monkeypatch.setattr(resampling, "LAST_KEYS", 3)
    rng = random.Random(1)
    keys = [(rng.choice([0, 0, 0, 5, -2**40]), rng.randint(0, 9)) for _ in range(500)]
    rows = spark.createDataFrame(keys, "a long, b long").repartition(6)
    for n in (1, 250, 500):
        assert nth_key(rows, n) == sorted(keys)[n - 1]
