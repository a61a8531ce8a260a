"""Global order without a single partition.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. These helpers give the same results from a distributed range sort:
rows are range-partitioned on the sort key (Spark samples the key to pick
balanced boundaries, so a skewed key is split across many tasks), each
partition is sorted locally, and a tiny table of per-partition row counts -
one row per partition, a proven bound - turns local positions into global
row numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clvforge.session import keep


def _sort_cols(order_cols) -> list[Column]:
    return [c if isinstance(c, Column) else F.col(c).asc_nulls_last() for c in order_cols]


def global_row_number(df: DataFrame, order_cols, name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``name`` column numbering rows in ``order_cols`` order.

    Rows that tie on every order column get distinct numbers in an
    unspecified order, as with ``row_number``.
    """
    sort = _sort_cols(order_cols)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    ranged = keep(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets.append((int(row["_pid"]), running))
        running += int(row["_n"])
    table = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset bigint")
    return (ranged.join(F.broadcast(table), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local") + 1)
            .drop("_pid", "_local", "_offset"))


def neighbour(numbered: DataFrame, value_cols, row_col: str = "row_number",
              offset: int = 1, prefix: str = "next_") -> DataFrame:
    """Attach the values of the row ``offset`` places later (``-1``: earlier)
    in a globally numbered DataFrame, null at the edge. An equi-join on the
    row number, so it shuffles like any join and has no hot key."""
    other = numbered.select((F.col(row_col) - offset).alias("_match"),
                            *[F.col(c).alias(prefix + c) for c in value_cols])
    return (numbered.join(other, numbered[row_col] == other["_match"], "left")
            .drop("_match"))
