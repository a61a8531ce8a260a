"""Warehouse access over JDBC: reading a query's result and replacing a table.

Reads are split across tasks on a numeric column so a large extract is not
pulled through one connection; writes replace the target table whole.
Connection options (URL, user, password, driver) come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(spark: SparkSession, url: str, query: str, options: dict | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int = 64) -> DataFrame:
    """Result of ``query`` as a DataFrame. With ``partition_column`` and its
    bounds, ``partitions`` range queries run in parallel."""
    reader = spark.read.format("jdbc").option("url", url).options(**(options or {}))
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) AS q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    else:
        reader = reader.option("query", query)
    return reader.load()


def replace_table(df: DataFrame, url: str, table: str, options: dict | None = None,
                  batch_size: int = 10000) -> None:
    """Replace ``table`` with the rows of ``df`` (truncate and load when the
    table exists, so grants and indexes survive)."""
    (df.write.format("jdbc").mode("overwrite")
     .option("url", url).option("dbtable", table).option("truncate", "true")
     .option("batchsize", str(batch_size)).options(**(options or {}))
     .save())
