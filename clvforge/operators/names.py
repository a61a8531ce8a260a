"""Company-name consolidation: cleaned name keys, sums per name and
registration number, neighbour relabelling, similarity joins and clusters.

Neighbours in sorted order come from a distributed range sort
(``ordering.global_row_number``) and an equi-join on the row number, never
from a window over the whole table.

The similarity join is exact without comparing all pairs. Two character sets
A and B within Jaccard distance t share I = |A and B| >= (1 - t) |A or B|, so
A loses at most floor(t |A|) characters on the way to A and B (and B
likewise). Every set therefore emits its subsets with up to floor(t |A|)
characters removed; sets that meet the threshold meet on the key A and B,
and a pair is kept only on that key, so each pair appears once. Names with
identical character sets are at distance 0 and pair up directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvforge.functions import text as TX
from clvforge.operators import ordering as O
from clvforge.session import keep, written
from clvforge.sources.tables import CUSTOMER_MART_MEASURES

BUSINESS_SEGMENTS = ("BTB", "BTI")
SUM_MONEY = "decimal(28,2)"


def customer_name_keys(customer_dim: DataFrame) -> DataFrame:
    """Business customers with their cleaned name, name-and-number key and
    whether the key is usable (no missing part)."""
    cleaned = TX.clean_name(F.col("company_name"))
    name_cvr = F.concat(F.coalesce(cleaned, F.lit("NA")), F.lit("_"),
                        F.coalesce(F.col("cvr"), F.lit("NA")))
    kept = ~((name_cvr == "_") | name_cvr.contains("_NA") | name_cvr.contains("NA_"))
    return (customer_dim.where(F.col("segment").isin(*BUSINESS_SEGMENTS))
            .select("customer_key", cleaned.alias("cleaned_name"), "cvr",
                    name_cvr.alias("name_cvr"), kept.alias("kept")))


def name_cvr_sums(customer_dim: DataFrame, customer_cltv: DataFrame,
                  measures=tuple(CUSTOMER_MART_MEASURES)) -> DataFrame:
    """Mart measures summed per (cleaned name, registration number); a
    missing value counts as 0, so sums are never null."""
    keys = customer_name_keys(customer_dim).where("kept")
    mart = customer_cltv.select("customer_key", *measures)
    rows = keys.join(mart, "customer_key", "left")
    return (rows.groupBy("cleaned_name", "cvr")
            .agg(F.count(F.lit(1)).alias("customers"),
                 *[F.sum(F.coalesce(F.col(m), F.lit(0))).cast(SUM_MONEY).alias(m) for m in measures]))


def relabel_with_next(rows: DataFrame, name_col: str, order_cols, threshold: float,
                      out_col: str = "company", next_col: str = "next_name") -> DataFrame:
    """Replace each row's name by the next row's name (in ``order_cols``
    order) when their character-set distance is at most ``threshold``.
    Names are compared as they were, so replacements never chain; the last
    row keeps its own name."""
    numbered = O.global_row_number(rows, order_cols, "_rn")
    joined = O.neighbour(numbered, [name_col], "_rn", 1, "_next_")
    nxt = F.col("_next_" + name_col)
    close = nxt.isNotNull() & TX.within_threshold(F.col(name_col), nxt, threshold)
    return (joined.withColumn(out_col, F.when(close, nxt).otherwise(F.col(name_col)))
            .withColumnRenamed("_next_" + name_col, next_col)
            .drop("_rn"))


def consolidate(sums: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Name-and-number sums with ``company``: the next row's cleaned name when
    nearly identical, sorted by cleaned name then number (code points)."""
    out = relabel_with_next(sums, "cleaned_name",
                            [F.col("cleaned_name").asc_nulls_last(), F.col("cvr").asc_nulls_last()],
                            threshold)
    return out.select("cleaned_name", "cvr", "company", *CUSTOMER_MART_MEASURES)


def relabel_with_previous(consolidated: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Each consolidated row with the previous row's company and, where the
    two are within ``threshold``, that previous company as its new label; the
    first row has no previous company and a null label."""
    numbered = O.global_row_number(
        consolidated.select("cleaned_name", "cvr", "company"),
        [F.col("cleaned_name").asc_nulls_last(), F.col("cvr").asc_nulls_last()], "_rn")
    joined = O.neighbour(numbered, ["company"], "_rn", -1, "previous_")
    prev = F.col("previous_company")
    close = TX.within_threshold(F.col("company"), prev, threshold)
    relabelled = F.when(prev.isNull(), F.lit(None).cast("string")).when(close, prev).otherwise(F.col("company"))
    return joined.select("cleaned_name", "cvr", "company", "previous_company",
                         relabelled.alias("relabelled"))


def company_dim_relabel(company_dim: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Distinct cleaned company-dimension names, each with the next name and
    its replacement."""
    names = (company_dim.where(F.col("company_name").isNotNull())
             .select(TX.clean_name(F.col("company_name")).alias("name")).distinct())
    out = relabel_with_next(names, "name", [F.col("name").asc()], threshold,
                            out_col="new_name", next_col="next_name")
    return out.select("name", "next_name", "new_name")


# ----------------------------------------------------------- similarity join

def _deletion_keys(sets: DataFrame, threshold: float) -> DataFrame:
    """``(cs, key)``: every subset of each character set ``cs`` with at most
    floor(t * |cs|) characters removed (t as an exact fraction)."""
    t = TX.threshold_fraction(threshold)
    sized = sets.select("cs", F.size("cs").alias("n"))
    sized = sized.withColumn("dmax", F.floor(F.col("n") * t.numerator / t.denominator).cast("int"))
    deepest = sized.agg(F.max("dmax")).first()[0] or 0
    level = sized.select("cs", "n", "dmax", F.array().cast("array<int>").alias("del"),
                         F.lit(-1).alias("last"))
    levels = [level]
    for _ in range(deepest):
        grow = level.where((F.size("del") < F.col("dmax")) & (F.col("last") + 1 <= F.col("n") - 1))
        level = (grow.select("cs", "n", "dmax", "del",
                             F.explode(F.sequence(F.col("last") + 1, F.col("n") - 1)).alias("pos"))
                 .select("cs", "n", "dmax", F.concat("del", F.array("pos")).alias("del"),
                         F.col("pos").alias("last")))
        levels.append(level)
    union = levels[0]
    for lv in levels[1:]:
        union = union.unionByName(lv)
    key = F.filter(F.col("cs"), lambda c, i: ~F.array_contains(F.col("del"), i))
    return union.select("cs", key.alias("key"))


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(cs_a, cs_b)`` of different character sets, cs_a < cs_b, within
    ``threshold``, with their distance."""
    keys = keep(_deletion_keys(sets, threshold))
    a = keys.select(F.col("cs").alias("cs_a"), "key")
    b = keys.select(F.col("cs").alias("cs_b"), "key")
    pairs = a.join(b, "key").where(F.col("cs_a") < F.col("cs_b"))
    inter = F.array_intersect("cs_a", "cs_b")
    return (pairs.where(F.size(inter) == F.size("key"))
            .where(TX.within_threshold_sets(F.col("cs_a"), F.col("cs_b"), threshold))
            .select("cs_a", "cs_b", TX.jaccard_distance_sets(F.col("cs_a"), F.col("cs_b")).alias("distance")))


def _with_char_sets(names: DataFrame) -> DataFrame:
    return keep(names.select("name").where(F.col("name").isNotNull()).distinct()
                .withColumn("cs", TX.char_set(F.col("name"))))


def name_clusters(names: DataFrame, threshold: float = 0.1) -> DataFrame:
    """``(name, cluster, size)``: distinct names grouped by chains of pairs
    within ``threshold`` character-set Jaccard distance; ``cluster`` is the
    group's first name.

    Names with the same characters are one node, so however many there are,
    they add no pairs. A node goes by its first name."""
    named = _with_char_sets(names)
    nodes = keep(named.groupBy("cs").agg(F.min("name").alias("name"), F.count("*").alias("names")))
    first_a, first_b = (nodes.select(F.col("cs").alias(f"cs_{s}"), F.col("name").alias(f"name_{s}")) for s in "ab")
    links = similar_sets(nodes.select("cs"), threshold).join(first_a, "cs_a").join(first_b, "cs_b")
    clusters = connected_clusters(nodes, links).select("name", "cluster").join(nodes, "name")
    sizes = clusters.groupBy("cluster").agg(F.sum("names").alias("size"))
    return named.join(clusters.select("cs", "cluster"), "cs").join(sizes, "cluster").select("name", "cluster", "size")


def similar_names(names: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Every unordered pair of distinct names within ``threshold``
    character-set Jaccard distance: ``name_a < name_b`` and their distance."""
    named = _with_char_sets(names)
    sets = named.select("cs").distinct()
    set_pairs = similar_sets(sets, threshold)
    left = named.select(F.col("name").alias("n1"), F.col("cs").alias("cs_a"))
    right = named.select(F.col("name").alias("n2"), F.col("cs").alias("cs_b"))
    across = (set_pairs.join(left, "cs_a").join(right, "cs_b")
              .select(F.least("n1", "n2").alias("name_a"), F.greatest("n1", "n2").alias("name_b"),
                      "distance"))
    # Names with the same character set are at distance 0 from each other.
    same = (left.join(right, left["cs_a"] == right["cs_b"]).where(F.col("n1") < F.col("n2"))
            .select(F.col("n1").alias("name_a"), F.col("n2").alias("name_b"),
                    F.lit(0.0).alias("distance")))
    return across.unionByName(same)


def _both_ways(edges: DataFrame) -> DataFrame:
    """``(u, v)`` for every edge ``(a, b)`` in both directions."""
    return (edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
            .unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v"))))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest of the node and its
    neighbours."""
    adj = _both_ways(edges)
    smallest = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (adj.where(F.col("v") > F.col("u")).join(smallest, "u")
            .select(F.col("m").alias("a"), F.col("v").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    below = _both_ways(edges).where(F.col("v") < F.col("u"))
    smallest = below.groupBy("u").agg(F.min("v").alias("m"))
    moved = (below.join(smallest, "u").where(F.col("v") != F.col("m"))
             .select(F.col("m").alias("a"), F.col("v").alias("b")))
    own = smallest.select(F.col("m").alias("a"), F.col("u").alias("b"))
    return moved.unionByName(own).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every edge joins a root to a leaf and every leaf has one root
    (one aggregate over the edges)."""
    marks = (edges.select(F.col("b").alias("n"), F.lit(1).alias("leaf"), F.lit(0).alias("root"))
             .unionByName(edges.select(F.col("a").alias("n"), F.lit(0).alias("leaf"), F.lit(1).alias("root"))))
    bad = (marks.groupBy("n").agg(F.sum("leaf").alias("leaf"), F.max("root").alias("root"))
           .where((F.col("leaf") > 1) | ((F.col("leaf") == 1) & (F.col("root") == 1))))
    return bad.limit(1).count() == 0


def connected_clusters(names: DataFrame, edges: DataFrame) -> DataFrame:
    """``(name, cluster, size)``: each name's connected group under ``edges``
    (``name_a``, ``name_b``), labelled by its smallest name.

    Alternating large-star and small-star steps (Kiveris et al., 2014) turn
    every group into a star around its smallest name in a number of rounds
    that grows with the logarithm of the group size, not with its longest
    chain. Each step keeps at most as many edges as it was given, and each
    step's edges are written out so lineage stays short.
    """
    current = written(edges.select(F.least("name_a", "name_b").alias("a"),
                                   F.greatest("name_a", "name_b").alias("b"))
                      .where(F.col("a") < F.col("b")).distinct(), "name-links")
    while not _is_star_forest(current):
        current = written(_small_star(written(_large_star(current), "name-links")), "name-links")
    roots = current.select(F.col("b").alias("name"), F.col("a").alias("label"))
    labels = (names.select("name").distinct().join(roots, "name", "left")
              .select("name", F.coalesce("label", "name").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("name", F.col("label").alias("cluster"), "size")
