"""The word model against a direct Kneser-Ney computation, and what it keeps."""

import math
import random
from collections import Counter

import pytest

from clvforge.llm import perplexity
from clvforge.llm.perplexity import fluent_documents, perplexities, train


def cuts(counts):
    n = [sum(c == i for c in counts) for i in range(1, 5)]
    y = n[0] / max(n[0] + 2 * n[1], 1)
    return [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.05), i + 0.95) if n[i] else 0.5 for i in range(3)]


class Direct:
    """Interpolated Kneser-Ney over word pairs; pairs seen once are left out."""

    def __init__(self, texts):
        self.pairs = Counter(p for t in texts for p in zip(["<s>", *t.split()], t.split()))
        self.words = Counter(w for _, w in self.pairs)
        self.pair_cuts, self.word_cuts = cuts(self.pairs.values()), cuts(self.words.values())

    def word(self, w):
        off = {x: self.word_cuts[min(n, 3) - 1] for x, n in self.words.items()}
        rest = sum(off.values()) / (len(self.words) + 1)
        return (self.words.get(w, 0) - off.get(w, 0) + rest) / self.words.total()

    def pair(self, v, w):
        after = {x: n for (b, x), n in self.pairs.items() if b == v}
        if not after:
            return self.word(w)
        off = {x: 1 if n == 1 else self.pair_cuts[min(n, 3) - 1] for x, n in after.items()}
        return (after.get(w, 0) - off.get(w, 0) + sum(off.values()) * self.word(w)) / sum(after.values())

    def perplexity(self, text):
        words = text.split()
        return math.exp(-sum(math.log(self.pair(v, w)) for v, w in zip(["<s>", *words], words)) / len(words)) if words else None


@pytest.mark.parametrize("rows", [5_000_000, 7])
def test_equals_direct_model(spark, monkeypatch, rows):
    monkeypatch.setattr(perplexity, "PASS_ROWS", rows)
    rng = random.Random(6)
    texts = [" ".join(rng.choices("the a cat dog sat ran on to mat sea".split(), weights=range(10, 0, -1), k=rng.randint(0, 12)))
             for _ in range(40)]
    other = ["the dog sat on a ship", "ship ship", "", None, "sea mat", texts[0]]
    direct = Direct(texts)
    assert sum(direct.pair("the", w) for w in [*direct.words, "unknown"]) == pytest.approx(1)
    model = train(spark.createDataFrame([(t,) for t in [*texts, None]], "text string"))
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(other)], "id long, lang string, text string").repartition(3)
    got = {r["id"]: r["perplexity"] for r in perplexities(docs, *model).collect()}
    for i, text in enumerate(other):
        want = direct.perplexity(text or "")
        assert got[i] == (None if want is None else pytest.approx(want, rel=1e-5))


def test_keeps_prose_and_drops_noise(spark):
    rng = random.Random(2)
    words = ["the", "river", "runs", "down", "to", "a", "quiet", "sea", "and", "rests"]
    prose = [(i, "en", " ".join(rng.choices(words, k=rng.randint(30, 200))) + ".") for i in range(300)]
    noise = [(1000 + i, "en", "".join(rng.choices("XQZ%$#&*!|07", k=400))) for i in range(20)]
    odd = [(2000, "en", None), (2001, "xx", ""), (2002, None, prose[0][2]), (None, "en", prose[0][2]), prose[0]]
    docs = spark.createDataFrame(prose + noise + odd, "doc_id long, lang string, text string")
    trusted = docs.where("doc_id < 200")
    kept = [r["doc_id"] for r in fluent_documents(docs, trusted).collect()]
    assert len({i for i in kept if i is not None and i < 300}) >= 290 and kept.count(0) == 2
    assert not [i for i in kept if i is not None and 1000 <= i < 2002] and 2002 in kept and None in kept
    assert fluent_documents(docs, trusted.limit(0)).count() == 0
    assert fluent_documents(docs.limit(0), trusted).count() == 0


def test_drops_real_words_in_senseless_order(spark):
    rng = random.Random(3)
    parts = [["the", "a", "one"], ["old", "quiet", "wide"], ["river", "sea", "lake"], ["runs", "rests", "waits"], ["here", "there", "below"]]
    prose = [" ".join(rng.choice(p) for _ in range(20) for p in parts) for _ in range(200)]
    mixed = [" ".join(rng.sample(t.split(), 100)) for t in prose[:30]]
    docs = spark.createDataFrame([(i, "en", t) for i, t in enumerate(prose + mixed)], "doc_id long, lang string, text string")
    kept = {r["doc_id"] for r in fluent_documents(docs, docs.where("doc_id < 150")).collect()}
    assert len(kept & set(range(200))) >= 190 and not kept & set(range(200, 230))
