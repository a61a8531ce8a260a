"""Line removal against a direct count, and the perfect hash by itself."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from clvforge.llm import line_dedup
from clvforge.llm.line_dedup import PerfectHash, drop_frequent_lines, hashes


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = hashes([str(i).encode() for i in range(5000)])
    index = PerfectHash.build(keys)
    assert sorted(index.slots(keys)) == list(range(5000))
    assert PerfectHash.build(keys[:0]).slots(keys[:3]).tolist() == [-1] * 3


def plain(texts, min_docs, min_chars):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    docs = [(t or "").split("\n") for t in texts]
    seen = Counter(k for lines in docs for k in {key(x) for x in lines})
    gone = {k for k, n in seen.items() if n >= min_docs and len(k) >= min_chars}
    kept = [[x for x in lines if key(x) not in gone] for lines in docs]
    return sorted((i, len(a), len(a) - len(b), "\n".join(b)) for i, (a, b) in enumerate(zip(docs, kept)))


def check(spark, texts, min_docs=3, min_chars=1):
    rows = [(i, t, 1, "s", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, shard string, id int").repartition(3)
    got = drop_frequent_lines(docs, min_docs, min_chars).collect()
    assert sorted(map(tuple, got)) == plain(texts, min_docs, min_chars)


def odd_texts():
    rng = random.Random(3)
    parts = ["Menu", " menu\t", "MENU\r", "É", "é", "", "  ", "\x1c", "\xa0menu", "x", "y " * 20000, "one", "two", "x\x00"]
    texts = ["\n".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(60)]
    return [*texts, *[f"only {i}\nmenu" for i in range(20)], None, "", None, *texts[:4]]


def test_equals_direct_count(spark):
    check(spark, odd_texts())
    check(spark, odd_texts(), min_docs=2, min_chars=4)
    check(spark, ["a", "b"])
    check(spark, [])


def test_several_shards_and_passes(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 2)
    monkeypatch.setattr(line_dedup, "PASS_BYTES", 17 * 4)
    check(spark, odd_texts())


def test_memory_follows_few_texts_of_a_batch(spark):
    """A batch may hold thousands of texts; only some are cut into lines at a time."""
    class Docs:
        sparkSession, schema = spark, None

        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            self.run = run
            return self

        def groupBy(self, *columns):
            return spark.createDataFrame([], "h1 long, h2 long, docs long").groupBy("h1", "h2")

    texts = ["\n".join(f"text {i} line {j}" for j in range(50)).encode() for i in range(10_000)]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts), "n_dropped": pa.array([0] * len(texts), pa.int64())})
    for job in (lambda docs: line_dedup._drop_pass(docs, 1, [], 1), lambda docs: line_dedup.frequent_lines(docs, 2, 1)):
        docs = Docs()
        job(docs)
        tracemalloc.start()
        rows = sum(len(out) for out in docs.run([batch]))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows >= len(texts)
        assert peak < 3 * batch.nbytes
