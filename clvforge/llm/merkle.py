"""Merkle manifest of a dataset: one root hash that vouches for every document.

Documents are leaves. Within a group (say, a source), runs of three neighbours
become their parent's hash until one is left, and the groups' hashes are joined
in the same way. A document is checked from its own hash and its siblings' on
the way up, without reading any other document.

Stored nodes span four levels: a row holds a node's siblings on its next four
steps and the key of the node it then reaches. A recursive query climbs along
these keys, so a billion documents need six rounds instead of twenty. The 81
leaves that reach the same node climb on side by side in one row, each with its
own hash, and share the siblings they meet.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvforge.operators.ordering import global_row_number
from clvforge.session import written

FANOUT, STEPS = 3, 4
SPAN = FANOUT**STEPS
GROUPS = -1  # the tree over the groups' hashes
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

STEP_TYPE = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))
# A node's hash covers its children's digests as hexadecimal text.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT node, parent, CAST(NULL AS BINARY) AS subroot, X'' AS siblings,
         transform(arrays_zip(rows, steps), r -> aggregate(r.steps, coalesce(r.rows.found, r.rows.hash),
           (h, s) -> unhex(sha2(lower(hex(concat(s.before, h, s.after))), 256)))) AS folded
  FROM {leaves}
  UNION ALL
  SELECT c.node, n.parent, coalesce(c.subroot, CASE WHEN n.node.tree = -1 THEN n.hash END),
         aggregate(n.steps, c.siblings, (p, s) -> concat(p, s.before, s.after)),
         transform(c.folded, f -> aggregate(n.steps, f,
           (h, s) -> unhex(sha2(lower(hex(concat(s.before, h, s.after))), 256))))
  FROM climb c JOIN {nodes} n ON n.node = c.parent
)
SELECT * FROM climb WHERE parent IS NULL"""


@dataclass(frozen=True)
class Manifest:
    """``leaves`` (a row for up to 81 of them) and ``nodes`` hold the stored
    tree, ``root`` its hash (None without documents)."""
    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 over all columns as text, each with its byte count in front so
    that no two rows are written alike; ``-`` stands for null."""
    def part(column: Column) -> Column:
        text = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def climb_block(digests: list[bytes], levels: int) -> tuple[list[list[dict]], bytes]:
    """Siblings of each of up to 81 neighbours on its next ``levels`` steps,
    and the digest they all reach."""
    steps: list[list[dict]] = [[] for _ in digests]
    width = 1
    for _ in range(levels):
        for at, own in enumerate(steps):
            place = at // width
            first = place - place % FANOUT
            own.append({"before": b"".join(digests[first:place]),
                        "after": b"".join(digests[place + 1:first + FANOUT])})
        digests = [sha256(b"".join(digests[i:i + FANOUT]).hex().encode()).digest() for i in range(0, len(digests), FANOUT)]
        width *= FANOUT
    return steps, digests[0]


def _climb_blocks(batches):
    for batch in batches:
        blocks = zip(batch.column("rows").to_pylist(), batch.column("levels").to_pylist())
        done = [climb_block([r["hash"] for r in rows], levels) for rows, levels in blocks]
        yield (batch.append_column("steps", pa.array([steps for steps, _ in done], pa.list_(STEP_TYPE)))
               .append_column("above", pa.array([above for _, above in done], pa.binary())))


def _tier(nodes: DataFrame, tier: int) -> DataFrame:
    """Stored rows of the given ``(tree, place, size, hash, ...)`` nodes, where
    ``size`` is the number of nodes in the tree at this height."""
    levels = reduce(lambda e, n: e.when(F.col("size") <= FANOUT**n, n), range(1, STEPS), F.when(F.col("size") <= 1, 0))
    last = F.col("size") <= SPAN
    above = F.when(~last, F.struct("tree", F.lit(tier + 1).alias("tier"), F.col("block").alias("place")))
    above = above.when(F.col("tree") != GROUPS, F.struct(F.lit(GROUPS).cast("long").alias("tree"), F.lit(0).alias("tier"),
                                                         F.col("tree").alias("place")))
    blocks = (nodes.groupBy("tree", F.expr(f"place div {SPAN}").alias("block"), "size")
              .agg(F.sort_array(F.collect_list(F.struct("place", *[c for c in nodes.columns if c not in ("tree", "size", "place")])))
                   .alias("rows")).withColumn("levels", levels.otherwise(STEPS)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in blocks.schema)
    steps = "array<array<struct<before: binary, after: binary>>>"
    node = F.struct("tree", F.lit(tier).alias("tier"), F.col("block").alias("place"))
    return written(blocks.mapInArrow(_climb_blocks, f"{fields}, steps {steps}, above binary")
                   .select("tree", "size", "block", "above", node.alias("node"), above.alias("parent"), "rows", "steps"),
                   "manifest-tier")


def _tree(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """Stored tiers of all trees in ``nodes``, and each tree's top hash."""
    tiers, tops = [], []
    while True:
        tier = _tier(nodes, len(tiers))
        tiers.append(tier)
        tops.append(tier.where(F.col("size") <= SPAN).select("tree", "above"))
        if largest <= SPAN:
            return tiers, reduce(DataFrame.unionByName, tops)
        largest = -(-largest // SPAN)
        nodes = tier.where(F.col("size") > SPAN).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / SPAN).alias("size"), F.col("above").alias("hash"))


def build_manifest(docs: DataFrame, leaf: Column, found: Column | None = None, id_col: str = "doc_id",
                   group_col: str = "source") -> Manifest:
    """The tree over all rows of ``docs``.

    ``leaf`` is a row's hash (see ``row_hash``). ``found`` may give the hash of
    the row as it is now, for ``verify``; null means unchanged. In each group,
    leaves ascend by id, null first, then by hash, so that repeated ids have a
    fixed order. Groups ascend by their UTF-8 bytes, null first."""
    found = (F.lit(None) if found is None else found).cast("string")
    rows = written(docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.unhex(leaf).alias("hash"),
                               F.unhex(found).alias("found")), "manifest-leaves")
    placed = global_row_number(rows, [F.col(c).asc_nulls_first() for c in ("group", "id", "hash")], "row")
    groups = placed.groupBy("group").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    groups = written(global_row_number(groups, ["first"], "number"), "manifest-groups")
    count, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    own = groups.select(F.col("group").alias("own"), "first", "size", (F.col("number") - 1).alias("tree"))
    nodes = (placed.join(own, F.col("group").eqNullSafe(F.col("own")))
             .select("tree", (F.col("row") - F.col("first")).alias("place"), "size", "hash", "id", "found"))
    (leaves, *upper), subroots = _tree(nodes, largest)
    over_groups, root = _tree(subroots.select(F.lit(GROUPS).cast("long").alias("tree"), F.col("tree").alias("place"),
                                              F.lit(count).cast("long").alias("size"), F.col("above").alias("hash")), count)
    # One row for each node that leaves climb through.
    each = F.explode(F.arrays_zip("rows", "steps")).alias("r")
    nodes = reduce(DataFrame.unionByName, [
        t.select("node", "parent", each).select(F.struct("node.tree", "node.tier", "r.rows.place").alias("node"),
                                                F.col("r.rows.hash").alias("hash"), "r.steps", "parent")
        for t in [*upper, *over_groups]])
    top = root.first()
    return Manifest(leaves.select("node", "parent", "rows", "steps"), written(nodes, "manifest-nodes"),
                    top and bytes(top["above"]).hex())


def verify(manifest: Manifest, id_col: str = "doc_id") -> DataFrame:
    """``(id, leaf, subroot, root, proof_sha256, folded_root, verified)`` per
    document: ``folded_root`` is the root that follows from the document as
    found and its stored siblings, ``proof_sha256`` the hash over those
    siblings, level by level from left to right."""
    spark = manifest.leaves.sparkSession
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # the climb has a row per document and round
    try:
        climbed = written(spark.sql(CLIMB_SQL, leaves=manifest.leaves, nodes=manifest.nodes), "manifest-climb")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    def text(digest: str) -> Column:
        return F.lower(F.hex(digest))

    root = F.lit(manifest.root).cast("string")
    met = F.aggregate("r.steps", F.lit(b""), lambda p, s: F.concat(p, s["before"], s["after"]))
    return (climbed.select("node", "subroot", "siblings", "folded").join(manifest.leaves.select("node", "rows", "steps"), "node")
            .select("subroot", "siblings", F.explode(F.arrays_zip("rows", "steps", "folded")).alias("r"))
            .select(F.col("r.rows.id").alias(id_col), text("r.rows.hash").alias("leaf"), text("subroot").alias("subroot"),
                    root.alias("root"), F.sha2(F.lower(F.hex(F.concat(met, "siblings"))), 256).alias("proof_sha256"),
                    text("r.folded").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == root))
