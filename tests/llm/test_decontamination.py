"""Benchmark search on made-up documents with planted items."""

import random

from clvforge.llm.decontamination import common_words, contaminated_documents


def test_common_words_is_a_longest_common_subsequence():
    assert common_words("a b c d e".split(), "x b d c e".split()) in ([4, 3, 1], [4, 2, 1])
    assert common_words([], ["a"]) == []


def test_finds_exact_and_reworded_items_only(spark):
    rng = random.Random(4)
    vocabulary = ["the", "of", "and"] * 800 + [f"w{i}x" for i in range(20000)]

    def sentence(n):
        return " ".join(rng.choices(vocabulary, k=n))

    items = [(i, f"{sentence(rng.randint(12, 35))}. {sentence(8)}.") for i in range(30)]
    rows, expected = [], {}
    for i in range(200):
        text = sentence(rng.randint(0, 400))
        if i % 4 == 0:
            item, passage = rng.choice(items)
            words = passage.split()
            if i % 8 == 0:  # reworded: every sixth word replaced
                words[::6] = rng.choices(vocabulary, k=len(words[::6]))
            text = f"{text} {' '.join(words)} {sentence(rng.randint(0, 300))}"
            expected[i] = [item]
        rows.append((i, text, 0))
    rows += [(200, None, 0), (201, "", 0), (0, rows[0][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_ids int")
    benchmark = spark.createDataFrame([*items, (90, None), (91, ""), (92, "the of")], "item_id long, text string")
    got = contaminated_documents(docs, benchmark).collect()
    assert {r["doc_id"]: r["item_ids"] for r in got} == expected and len(got) == len(expected) + 1
    assert contaminated_documents(docs.limit(0), benchmark).count() == 0
    assert contaminated_documents(docs, benchmark.limit(0)).count() == 0


def test_finds_verbatim_items_among_thousands(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}x" for i in range(20000)]
    texts = [rng.choices(vocabulary, k=300) for _ in range(500)]
    items = [(i, " ".join(texts[i // 4][70 * (i % 4):][:5 + i % 35])) for i in range(2000)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = contaminated_documents(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: r["item_ids"] for r in got} == {i: list(range(4 * i, 4 * i + 4)) for i in range(500)}


def test_finds_reworded_items_among_a_thousand(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}x" for i in range(20000)]
    items = [rng.choices(vocabulary, k=39) for _ in range(1000)]
    rows = []
    for i, words in enumerate(items):
        words = list(words)
        words[::6] = rng.choices(vocabulary, k=len(words[::6]))
        rows.append((i, " ".join(rng.choices(vocabulary, k=50) + words + rng.choices(vocabulary, k=50))))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    got = contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    found = {r["doc_id"] for r in got if r["item_ids"] == [r["doc_id"]]}
    assert len(found) >= 990
