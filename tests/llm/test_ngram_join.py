"""The similarity join against a comparison of all pairs."""

import random

from clvforge.llm import ngram_join
from clvforge.llm.ngram_join import similar_documents


def plain(texts, words, percent):
    def shingles(t):
        w = (t or "").encode().lower().split()
        return {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())

    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return sorted((i, len(s), label[i]) for i, s in enumerate(sets))


def made_up_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=30)
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([3, 8, 25, 60, 150]))
        for _ in range(rng.choice([1, 2, 10, 25])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 30)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [" ".join(passage + rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(60)]
    odd = [None, "", "  \n", "one", "ONE", "one two", "É x y z", "é x y z", "a\xa0b c d e", "the " * 3000, "the " * 2999]
    return texts + odd + texts[:5]


def check(spark, texts, words, percent):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, node int, n int")
    got = sorted(map(tuple, similar_documents(docs.repartition(4), words, percent).collect()))
    assert got == plain(texts, words, percent)


def test_equals_all_pairs(spark):
    check(spark, made_up_texts(), 4, 85)


def test_threshold_and_order_do_not_matter(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FREQUENT", 20)
    check(spark, made_up_texts(), 2, 60)


def test_nothing_to_link(spark):
    check(spark, [], 4, 85)
    check(spark, [None, "a b c d e f"], 4, 85)
