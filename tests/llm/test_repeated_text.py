"""Removal of repeated text against a direct search of every string."""

import random

import pytest

from clvforge.llm import repeated_text
from clvforge.llm.repeated_text import drop_repeated_text

SCHEMA = "doc_id long, text string, kept string"


def expected(rows, length):
    first = {}
    order = [(i if i is not None else 2**63 - 1, (t or "").encode()) for i, t, _ in rows]
    for i, t in order:
        for at in range(len(t) - length + 1):
            s = t[at:at + length]
            first[s] = min(first.get(s, i), i)
    out = []
    for (given, _, _), (i, t) in zip(rows, order):
        gone = bytearray(len(t))
        for at in range(len(t) - length + 1):
            if first[t[at:at + length]] < i:
                gone[at:at + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((given, len(t), sum(gone), sum(1 for x in bytes(gone).split(b"\0") if x), kept))
    return sorted(out, key=repr)


def words(rng, n):
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 9))) for _ in range(n))


@pytest.mark.parametrize("length, common", [(50, 20_000), (20, 20_000), (50, 8), (20, 2)])
def test_equals_direct_search(spark, length, common):
    rng = random.Random(length)
    shared = [words(rng, n) for n in (5, 8, 12, 60, 300)]
    rows = [(i, " ".join(rng.choice([words(rng, rng.randint(1, 80)), rng.choice(shared)]) for _ in range(4)), "x")
            for i in range(60)]
    rows += [(100, rows[3][1], None), (3, rows[5][1], None), (None, rows[7][1], None), (None, shared[4], None),
             (101, None, None), (102, "", None), (103, "a" * 5000, None), (104, "a" * 49, None),
             (105, "b" + "a" * 700, None), (106, "ab" * 100_000, None), (107, "x" + "ab" * 90, None),
             (108, shared[3][:length], None), (108, shared[3][:length], None)]
    rng.shuffle(rows)
    got = drop_repeated_text(spark.createDataFrame(rows, SCHEMA).repartition(5), length, common=common)
    assert sorted(((*r[:4], bytes(r[4])) for r in got.collect()), key=repr) == expected(rows, length)


def test_empty_table(spark):
    assert drop_repeated_text(spark.createDataFrame([], SCHEMA)).collect() == []


def test_writes_less_than_the_texts(spark, tmp_path, monkeypatch):
    """Where many documents share short passages, few strings are kept on disk."""
    monkeypatch.setattr(repeated_text, "written", lambda df, name: df.write.parquet(f"{tmp_path}/{name}")
                        or df.sparkSession.read.parquet(f"{tmp_path}/{name}"))
    rng = random.Random(3)
    shared = [words(rng, 12) for _ in range(100)]
    rows = [(i, " ".join(f"{rng.choice(shared)} {words(rng, 3)}" for _ in range(40)), None) for i in range(500)]
    got = drop_repeated_text(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert got.where("n_removed > 0").count() > 400
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet") if f.is_file()) < sum(len(t.encode()) for _, t, _ in rows)
