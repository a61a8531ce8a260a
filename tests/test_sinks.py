"""Whole-table replacement keeps one complete copy, also when a run stops;
delimited files keep their text; written iteration tables read back whole with a fresh plan."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clvforge.session import written
from clvforge.sources import sinks


def test_publish_replaces_whole_table(spark, scratch):
    path = os.path.join(scratch, "published", "company_clv")
    with pytest.raises(FileNotFoundError):
        sinks.read_published(spark, path)
    first = sinks.publish_table(spark.createDataFrame([(1, 1.0), (2, None)], "company_key long, clv540 double"), path)
    assert sorted(map(tuple, sinks.read_published(spark, path).collect())) == [(1, 1.0), (2, None)]
    sinks.publish_table(spark.createDataFrame([(3, 3.0)], "company_key long, clv540 double"), path)
    assert [tuple(r) for r in sinks.read_published(spark, path).collect()] == [(3, 3.0)]
    assert first.count() == 2  # a reader keeps its copy


@pytest.mark.parametrize("step", ["write", "mark"])
def test_stopped_run_leaves_the_last_copy(spark, scratch, monkeypatch, step):
    path = os.path.join(scratch, "published", f"stopped-{step}")
    sinks.publish_table(spark.range(5), path)
    again = spark.range(9)
    if step == "mark":
        def stop(*_):
            raise KeyboardInterrupt
        monkeypatch.setattr(sinks, "_mark_current", stop)
    else:
        again = again.select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises((KeyboardInterrupt, PySparkException)):
        sinks.publish_table(again, path)
    monkeypatch.undo()
    assert sinks.read_published(spark, path).count() == 5
    sinks.publish_table(spark.range(7), path)
    assert sinks.read_published(spark, path).count() == 7


def test_csv_keeps_odd_text(spark, scratch):
    # Made-up names that a careless file format would change.
    names = ["NA", "", None, " padded ", 'say "hi"', "a,b", "two\nlines", "cr\rlf\r\n", '"', "\n", "last\\", "part-00000"]
    rows = [(i, n, None if i % 3 else n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "place int, name string, cvr string").repartition(4)
    path = sinks.write_csv(df, os.path.join(scratch, "odd-text"))
    assert sorted(map(tuple, sinks.read_csv(spark, path, df.schema).collect())) == rows


def test_files_of_an_extract_have_a_bounded_number_of_lines(spark, scratch):
    df = spark.range(1000, numPartitions=2).select("id", F.concat(F.lit("two\nlines "), "id").alias("name"))
    path = sinks.write_csv(df, os.path.join(scratch, "many-lines"), lines_per_file=100)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 11  # the header has its own
    assert sorted(map(tuple, sinks.read_csv(spark, path, df.schema).collect())) == sorted(map(tuple, df.collect()))
    numbered = spark.range(1000).select(F.col("id").alias("line_no"), F.col("id").cast("string").alias("line"))
    path = sinks.write_lines(numbered, os.path.join(scratch, "many-numbers"), lines_per_file=100)
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    found = [open(os.path.join(path, f)).read().split() for f in files]
    assert max(map(len, found)) <= 100 and sum(found, []) == [str(i) for i in range(1000)]


def test_written_table_cuts_lineage(spark):
    base = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k long, v string")
    joined = base.join(base.withColumnRenamed("v", "w"), "k")
    out = written(joined, "lineage-test")
    assert sorted(map(str, out.collect())) == sorted(map(str, joined.collect()))
    plan = out._jdf.queryExecution().analyzed().toString()
    assert "Join" not in plan and "Relation" in plan
