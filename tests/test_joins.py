"""Joins against small sides: the same rows whether or not the side is broadcast."""

from clvforge.operators.joins import fits_broadcast, join_small


def test_join_small_same_rows_either_way(spark):
    large = spark.createDataFrame([(i % 7, i) for i in range(200)] + [(None, -1)], "k int, v int")
    small = spark.createDataFrame([(k, f"c{k}") for k in range(5)] + [(3, "dup")], "k int, code string")
    assert fits_broadcast(small, 6)
    assert not fits_broadcast(small, 5)
    plain = sorted(tuple(r) for r in large.join(small, "k").collect())
    for bound in (100, 2):
        got = sorted(tuple(r) for r in join_small(large, small, "k", max_rows=bound).collect())
        assert got == plain
    def key(row):
        return tuple((v is None, v) for v in row)

    left = sorted((tuple(r) for r in join_small(large, small, "k", "left", max_rows=2).collect()), key=key)
    want = sorted((tuple(r) for r in large.join(small, "k", "left").collect()), key=key)
    assert left == want
    assert (None, -1, None) in left
