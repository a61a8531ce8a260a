"""The classifier chain on made-up texts with held-out labels."""

import random

from clvforge.llm.toxicity import toxic_documents, train


def made_up(n):
    """Invented text. Abusive texts hold forms of two invented insults; spam is
    in capitals, and more often abusive."""
    rng = random.Random(9)
    syllables = ["ta", "ro", "mi", "ke", "lu", "so", "ne"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=3)) for _ in range(rng.randint(5, 60))]
        spam = rng.random() < 0.3
        toxic = rng.random() < (0.5 if spam else 0.2)
        if spam:
            words += ["!!!"] * 3
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "velpast"]) + rng.choice(syllables))
        rows.append((i, " ".join(words), int(not spam), int(toxic)))
    return rows


def test_finds_held_out_toxic_texts(spark):
    rows = made_up(1500)
    texts = [(i, t, "x") for i, t, _, _ in rows] + [(1500, None, "x"), (1501, "", "x"), (None, "grobnikta", "x"), (3, rows[3][1], "x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, features string")
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows[:1000]] + [(1, 1, 1), (2, None, None)],
                                   "doc_id long, quality int, toxic int")
    found = {r["doc_id"] for r in toxic_documents(docs, labels, min_docs=5).collect()}
    unseen = {i for i, _, _, t in rows[1000:] if t}
    assert len(found & unseen) >= 0.97 * len(unseen)
    assert len({i for i in found if i is not None and i >= 1000} - unseen) <= 2
    assert None in found


def test_learns_from_few_labels(spark):
    """Invented texts with eight invented insults, each in five labelled texts."""
    rng = random.Random(3)
    insults = ["grobnik", "velpast", "drumzak", "quolfit", "zibbert", "hokwand", "plimfug", "wexdorn"]
    plain = ["".join(p) for p in (rng.choices(["ta", "ro", "mi", "ke", "lu", "so", "ne"], k=3) for _ in range(60))]
    rows = [(i, " ".join(rng.choices(plain, k=20) + ([insults[i // 4 % 8]] if i % 4 == 0 else []))) for i in range(160)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(160)], "doc_id long, quality int, toxic int")
    chain = train(spark.createDataFrame(rows, "doc_id long, text string"), labels, ["quality", "toxic"])
    weight = dict(zip(chain.vocabulary, chain.weights[1])) if chain else {}
    assert all(weight.get(insult, 0) > 0 for insult in insults)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert toxic_documents(docs, labels).count() == 0
