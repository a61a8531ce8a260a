"""Repeated paragraphs against a comparison of all pairs."""

import os
import random

from clvforge.llm import paragraphs
from clvforge.llm.paragraphs import repeated_paragraphs


def expected(rows):
    found = []
    for doc, text in rows:
        for number, line in enumerate((text or "").split("\n")):
            words = line.lower().split()
            if doc is not None and len(words) >= 5:
                found.append((doc, number, {tuple(words[i:i + 5]) for i in range(len(words) - 4)}))
    group = list(range(len(found)))
    for i, (_, _, a) in enumerate(found):
        for j, (_, _, b) in enumerate(found[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    out = []
    for g in set(group):
        own = [found[i][:2] for i in range(len(found)) if group[i] == g]
        if len({doc for doc, _ in own}) > 1:
            out += [(*x, min(own)[0], x != min(own)) for x in own]
    return sorted(out)


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(5)

    def fresh(n):
        return [str(rng.randrange(10**6)) + "w" for _ in range(n)]

    base = [fresh(n) for n in (5, 12, 29, 30, 60, 60, 200, 5000)]

    def paragraph():
        if rng.random() < 0.4:
            return " ".join(fresh(rng.randint(1, 90)))
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 4])):
            words[rng.randrange(len(words))] = "changed"
        return " ".join(words)

    rows = [(i, "\n".join(paragraph() for _ in range(rng.randint(1, 4)))) for i in range(80)]
    rows += [(90, None), (91, ""), (92, "\n\n"), (None, rows[0][1]), (93, rows[1][1].upper()), (2, rows[2][1])]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, node int, cluster string")
    got = sorted(map(tuple, repeated_paragraphs(docs.repartition(4)).drop("sentence").collect()))
    assert got == expected(rows)


def test_finds_a_passage_inside_longer_paragraphs(spark):
    passage = "The boat left at dawn with nobody aboard."
    rows = [(1, f"Rain fell on the hills all night long. {passage} It was never seen again by anyone."),
            (2, f"Markets opened late on that cold day.  {passage}"), (3, f"Short title\n{passage}"), (4, "Nothing here is like the others at all.")]
    got = repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 0, 1, 1, False), (2, 0, 1, 1, True), (3, 1, None, 1, True)]


def test_empty_table(spark):
    assert repeated_paragraphs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_paragraphs_without_a_partner_are_kept_short(spark, monkeypatch):
    tables, write = [], paragraphs.written
    monkeypatch.setattr(paragraphs, "written", lambda *given: tables.append(write(*given)) or tables[-1])
    rng = random.Random(8)
    rows = [(i, "\n".join(" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=30)) for _ in range(100))) for i in range(200)]
    assert repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect() == []
    files = [f.removeprefix("file://") for table in tables for f in table.inputFiles()]
    assert sum(map(os.path.getsize, files)) < sum(len(text) for _, text in rows)
