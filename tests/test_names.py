"""Name cleaning, neighbour relabelling, similarity pairs and clusters,
checked against worked examples and brute force."""

import itertools

import numpy as np

import pytest
from pyspark.sql import functions as F

from clvforge.functions import text as TX
from clvforge.operators import names as N
from clvforge.plans import name_jobs


def _within(a: str, b: str, num: int = 1, den: int = 10) -> bool:
    A, B = set(a), set(b)
    return len(A | B) * (den - num) <= len(A & B) * den


def test_clean_name(spark):
    rows = [("Sø-Hus 2 ApS",), ("SØ-HUS 2 APS",), ("123",), (None,), ("Ål  A/S",)]
    df = spark.createDataFrame(rows, "n string")
    got = [r[0] for r in df.select(TX.clean_name(F.col("n"))).collect()]
    assert got == ["søhusaps", "søhusaps", "", None, "ålas"]


def test_customer_keys_drop_missing_parts(spark):
    rows = [(1, "BTB", "Sø-Hus 2 ApS", "01"), (2, "BTI", None, "02"), (3, "BTB", "Firma", None),
            (4, "BTB ", "Firma", "04"), (5, "btb", "Firma", "05"), (6, "BTI", "123", "06"),
            (7, "BTC", "Firma", "07")]
    df = spark.createDataFrame(rows, "customer_key long, segment string, company_name string, cvr string")
    got = {r["customer_key"]: (r["name_cvr"], r["kept"]) for r in N.customer_name_keys(df).collect()}
    assert got == {1: ("søhusaps_01", True), 2: ("NA_02", False), 3: ("firma_NA", False),
                   6: ("_06", True)}


def test_relabel_next_and_previous(spark):
    # Names in sorted order with their expected replacements.
    names = ["abcdefghi", "abcdefghij", "abcdefghijk", "lager", "regal", "søhusaps"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    nxt = {r["name"]: r["company"] for r in
           N.relabel_with_next(df, "name", [F.col("name").asc()], 0.1).collect()}
    assert nxt == {"abcdefghi": "abcdefghij", "abcdefghij": "abcdefghijk",
                   "abcdefghijk": "abcdefghijk", "lager": "regal", "regal": "regal",
                   "søhusaps": "søhusaps"}
    cons = spark.createDataFrame([(n, "1", n) for n in names], "cleaned_name string, cvr string, company string")
    prev = {r["company"]: r["relabelled"] for r in N.relabel_with_previous(cons, 0.9).collect()}
    assert prev == {"abcdefghi": None, "abcdefghij": "abcdefghi", "abcdefghijk": "abcdefghij",
                    "lager": "abcdefghijk", "regal": "lager", "søhusaps": "regal"}


def test_relabel_matches_sorted_scan(spark, sf001):
    rows = sorted(name_jobs.consolidated(spark, sf001).collect(), key=lambda r: (r.cleaned_name, r.cvr))
    for i, r in enumerate(rows):
        nxt = rows[i + 1].cleaned_name if i + 1 < len(rows) else None
        expect = nxt if nxt is not None and _within(r.cleaned_name, nxt) else r.cleaned_name
        assert r.company == expect


def test_similarity_equals_brute_force(spark):
    # Made-up names: near copies, anagrams, empty names and long names.
    names = ["", "", "abc", "cab", "abcdefghij", "abcdefghijk", "abcdefghi", "lager", "regal",
             "abcdefghijklmnopqrst", "abcdefghijklmnopqrsu", "abcdefghijklmnopqrstuv", "x", "xy",
             "søhusaps", "søhusap", "husapsøs", "aaaa", "a"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    for t in (0.0, 0.1, 0.25):
        frac = TX.threshold_fraction(t)
        got = {(r.name_a, r.name_b) for r in N.similar_names(df, t).collect()}
        distinct = sorted(set(names))
        want = {(a, b) for a, b in itertools.combinations(distinct, 2)
                if _within(a, b, frac.numerator, frac.denominator)}
        assert got == want, t


def test_clusters_follow_chains(spark):
    names = spark.createDataFrame([(n,) for n in ["a", "b", "c", "d", "e"]], "name string")
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("d", "e")], "name_a string, name_b string")
    got = {r.name: (r.cluster, r.size) for r in N.connected_clusters(names, edges).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similarity_job_brute_force(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    names = sorted({r.company for r in name_jobs.consolidated(spark, tables).collect()})
    want = {(a, b) for a, b in itertools.combinations(names, 2) if _within(a, b)}
    got = {(r.name_a, r.name_b) for r in name_jobs.company_name_similarity(spark, tables).collect()}
    assert got == want


def test_clusters_equal_union_find_on_chains(spark):
    rng = np.random.default_rng(5)
    names = [f"n{i:04d}" for i in range(200)]
    order = list(rng.permutation(names))
    # Two chains in shuffled order, a few extra links, and lone names.
    edges = [(order[i], order[i + 1]) for i in range(0, 24)]
    edges += [(order[i], order[i + 1]) for i in range(25, 49)]
    edges += [(order[int(a)], order[int(b)]) for a, b in rng.integers(0, 60, (6, 2)) if a != b]
    parent = {n: n for n in names}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in names:
        groups.setdefault(root(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.name: (r.cluster, r.size) for r in N.connected_clusters(
        spark.createDataFrame([(n,) for n in names], "name string"),
        spark.createDataFrame(edges, "name_a string, name_b string")).collect()}
    assert got == want


def test_many_names_with_the_same_letters(spark):
    """20,000 made-up names of the same letters have 200 million pairs."""
    same = [f"lager{'a' * (i % 150)}{'regl' * (i // 150)}" for i in range(20_000)]
    names = spark.createDataFrame([(n,) for n in [*same, "xyz", "", None, "xyz"]], "name string")
    got = N.name_clusters(names).groupBy("cluster", "size").count().collect()
    assert sorted(map(tuple, got)) == [("", 1, 1), ("lager", 20_000, 20_000), ("xyz", 1, 1)]


@pytest.mark.parametrize("threshold", [0.1, 0.25])
def test_clusters_over_letters_equal_clusters_over_names(spark, sf0001, threshold):
    names = name_jobs.consolidated_names(spark, sf0001)
    want = N.connected_clusters(names, N.similar_names(names, threshold))
    assert sorted(map(tuple, N.name_clusters(names, threshold).collect())) == sorted(map(tuple, want.collect()))
