"""The manifest against a plain tree built level by level."""

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from clvforge.llm.merkle import build_manifest, row_hash, verify


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in doc])


def paths(hashes):
    """The top hash, and for each leaf its siblings as (before, after) pairs."""
    steps, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for i, place in enumerate(at):
            first = place - place % 3
            steps[i].append(("".join(hashes[first:place]), "".join(hashes[place + 1:first + 3])))
        hashes = [sha(*hashes[i:i + 3]) for i in range(0, len(hashes), 3)]
        at = [place // 3 for place in at]
    return hashes[0], steps


def plain(docs, changed):
    def order(doc):
        return (doc[1] is not None, (doc[1] or "").encode(), doc[0] is not None, doc[0] or 0, leaf(doc))

    groups = [list(g) for _, g in groupby(sorted(docs, key=order), key=lambda d: d[1])]
    inner = [paths([leaf(d) for d in g]) for g in groups]
    root, outer = paths([subroot for subroot, _ in inner])
    out = []
    for group, (subroot, steps), above in zip(groups, inner, outer):
        for doc, own in zip(group, steps):
            folded = leaf(changed(doc))
            for before, after in own + above:
                folded = sha(before, folded, after)
            proof = sha(*[before + after for before, after in own + above])
            out.append((doc[0], leaf(doc), subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


def check(spark, docs):
    def changed(doc):
        even = doc[0] is not None and doc[0] % 2 == 0
        return (*doc[:2], doc[2].replace("\n", "") if even and doc[2] is not None else doc[2])

    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, source string, text string, hash string").repartition(3)
    columns = [F.col(c) for c in ("doc_id", "source", "text")]
    now = F.when(F.col("doc_id") % 2 == 0, row_hash([*columns[:2], F.replace("text", F.lit("\n"))]))
    got = verify(build_manifest(rows, row_hash(columns), now)).collect()
    assert sorted(map(tuple, got), key=str) == plain(docs, changed)


def test_equals_plain_tree(spark):
    docs = [(i, "large", f"line {i}\nnext" if i % 3 else f"line {i}") for i in range(300)]
    docs += [(1000 + i, f"s{i % 11}", "a\nb") for i in range(60)]
    docs += [(2000, "alone", None), (2001, None, ""), (None, None, "é\n"), (2001, None, ""), (2001, None, "x"), (7, "é", "y")]
    check(spark, docs)


def test_one_document_and_none(spark):
    check(spark, [(1, "a", "x\ny")])
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert verify(build_manifest(docs, row_hash([F.col("text")]))).collect() == []


def test_many_groups(spark):
    check(spark, [(i, f"g{i // 2}", "t\n") for i in range(200)])
