"""Sinks: whole-table replacement, delimited files, and where job outputs live.

A published table is a folder of complete copies. Each run writes a new copy and
then names it with an empty marker file, which file systems and object stores
create in one step. Readers take the copy with the highest marker. A run that
stops at any point therefore leaves the table as it was, and a reader keeps the
copy that it started with.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clvforge.session import checkpoint_dir
from clvforge.sources.european_csv import field_value, format_text, split_fields

OUTPUT_CONF = "spark.clvforge.output.dir"
CURRENT = "current"
# A text file whose records may hold line breaks is read by one task.
LINES_PER_FILE = 1_000_000


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``spark.clvforge.output.dir`` if set, else a
    subfolder of the shared checkpoint folder, else (single-machine runs
    only) a fresh local temporary folder."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured
    shared = checkpoint_dir(spark)
    if shared:
        return shared.rstrip("/") + "/clvforge-output"
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="clvforge-output-")
        spark.conf.set(OUTPUT_CONF, folder)
        return folder
    raise ValueError(f"set {OUTPUT_CONF} or spark.checkpoint.dir to a shared folder")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _current(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and name of the copy that is the table now; 0 and None without one."""
    fs, folder, _ = _fs(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    marks = [(int(number), copy) for _, number, copy in (n.split(".") for n in names if n.startswith(CURRENT + "."))]
    return max(marks, default=(0, None))


def _mark_current(spark: SparkSession, path: str, copy: str) -> None:
    number, _ = _current(spark, path)
    fs, marker, _ = _fs(spark, f"{path}/{CURRENT}.{number + 1:012d}.{copy}")
    if not fs.createNewFile(marker):
        raise OSError(f"could not publish {path}")


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it as published.

    Earlier copies stay in the folder for the operator's retention policy to drop."""
    copy = f"copy-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{path}/{copy}")
    _mark_current(df.sparkSession, path, copy)
    return df.sparkSession.read.parquet(f"{path}/{copy}")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as the last complete run left it."""
    _, copy = _current(spark, path)
    if copy is None:
        raise FileNotFoundError(f"no table has been published at {path}")
    return spark.read.parquet(f"{path}/{copy}")


def write_lines(lines: DataFrame, path: str, order_col: str = "line_no",
                text_col: str = "line", lines_per_file: int = LINES_PER_FILE) -> str:
    """Write text lines in ``order_col`` order as range-sorted part files.

    Concatenating the part files in name order gives the whole file; the sort
    is a distributed range sort, so no single task holds every line.
    """
    (lines.repartitionByRange(order_col).sortWithinPartitions(order_col)
     .select(text_col).write.mode("errorifexists").option("maxRecordsPerFile", lines_per_file).text(path))
    return path


def read_records(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """``(part, place, line)``: the records of delimited text files of two or
    more fields as they stand there. A line break inside quotes does not end a
    record. ``part`` and ``place`` ascend in file order."""
    # With one declared field, every record counts as malformed, and the reader
    # hands it over whole.
    raw = (spark.read.schema("field string, record string").option("columnNameOfCorruptRecord", "record")
           .option("sep", separator).option("quote", '"').option("escape", '"').option("multiLine", True)
           .option("lineSep", "\n").csv(path))
    return raw.select(F.col("_metadata.file_name").alias("part"), F.monotonically_increasing_id().alias("place"),
                      F.coalesce("record", "field").alias("line"))


def write_csv(df: DataFrame, path: str, lines_per_file: int = LINES_PER_FILE) -> str:
    """Write ``df`` as comma-separated text: a header line, NA for null, and
    quotes around text that needs them or is NA itself. The part files make up
    the file in name order, each with at most ``lines_per_file`` rows."""
    fields = [format_text(F.col(f.name), ",") if isinstance(f.dataType, T.StringType)
              else F.coalesce(F.col(f.name).cast("string"), F.lit("NA")) for f in df.schema]
    header = df.sparkSession.createDataFrame([(",".join(df.columns),)], "line string").coalesce(1)
    lines = header.unionByName(df.select(F.concat_ws(",", *fields).alias("line")))
    lines.write.mode("errorifexists").option("maxRecordsPerFile", lines_per_file).text(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a file of two or more columns written by ``write_csv``. A
    line with another number of fields stops the read."""
    is_header = F.col("part").startswith("part-00000") & (F.col("line") == ",".join(schema.names))
    fields = split_fields(F.col("line"), ",")
    whole = F.when(F.size(fields) == len(schema), fields).otherwise(
        F.raise_error(F.concat(F.lit("not a line of this file: "), "line")).cast("array<string>"))
    rows = read_records(spark, path, ",").where(~is_header).select(F.explode(F.array(whole)).alias("fields"))
    return rows.select(*[field_value(F.col("fields")[i]).cast(f.dataType).alias(f.name) for i, f in enumerate(schema)])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the output root for one run of a job."""
    return os.path.join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
