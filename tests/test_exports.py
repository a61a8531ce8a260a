"""Reading and writing semicolon exports with decimal commas, and the
comma-separated order extract."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clvforge.plans import export_jobs, rollup_jobs
from clvforge.sources import european_csv as EC
from clvforge.sources.tables import ORDER_FACT


def _lines(spark, lines, name="f.csv"):
    return spark.createDataFrame([(name, i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no int, line string")


def test_parse_export_lines(spark):
    # Made-up export lines, including broken ones.
    lines = ["﻿Company_Key;CompanyName;cvr;CLTVtodateProfit;CLTVtogo540Profit\r",
             '10;"Sø; ""Hus"" ApS";01234567;1234,5;-0,25',
             "20;Ål A/S;NA;1.000,00;NA",
             "",
             "30;Kun fire;felter;1,0",
             "x1;Navn;01;1,0;2,0",
             "40;Navn;01;ukendt;2,0",
             "50;Navn;01;1.00,0;2,0\r",
             '60;"Åben citat;01;1,0;2,0',
             "NA;Uden nøgle;02;-12.345,67;0"]
    df = _lines(spark, lines)
    rows = {r["line_no"]: r for r in EC.load_exports(df).collect()}
    assert set(rows) == {2, 3, 10}
    assert rows[2]["company_name"] == 'Sø; "Hus" ApS' and rows[2]["cvr"] == "01234567"
    assert rows[2]["cltv_todate_profit"] == Decimal("1234.50")
    assert rows[2]["cltv_togo540_profit"] == Decimal("-0.25")
    assert rows[3]["cvr"] is None and rows[3]["cltv_todate_profit"] == Decimal("1000.00")
    assert rows[3]["cltv_togo540_profit"] is None
    assert rows[10]["company_key"] is None and rows[10]["cltv_todate_profit"] == Decimal("-12345.67")
    bad = {r["line_no"]: r["reason"] for r in EC.quarantine_exports(df).collect()}
    assert bad == {5: "fields", 6: "key", 7: "amount", 8: "amount", 9: "fields"}


def test_empty_first_field_and_quoted_values(spark):
    # Made-up export lines.
    long_name = 'x""' * 30_000 + "y" * 40_000
    df = _lines(spark, [EC.EXPORT_HEADER, ";Name;01;1,0;2,0", ";a;b;c;1,0;2,0", '"10";"A";"01";"1.234,5";"-2,0"',
                        f'11;"{long_name}";02;1,0;2,0', '"NA";A;01;1,0;2,0'])
    rows = {r["line_no"]: r for r in EC.load_exports(df).collect()}
    assert set(rows) == {4, 5}
    assert rows[4]["company_key"] == 10 and rows[4]["cltv_todate_profit"] == Decimal("1234.50")
    assert rows[5]["company_name"] == long_name.replace('""', '"')
    bad = {r["line_no"]: r["reason"] for r in EC.quarantine_exports(df).collect()}
    assert bad == {2: "key", 3: "fields", 6: "key"}


def test_written_file_reads_back(spark, scratch):
    # Made-up names that need quotes, or look as if they did.
    names = ["A;B", 'Sø "Hus"', "NA", "", None, " plain "]
    df = spark.createDataFrame([(i, n, "01", Decimal("1.50"), None) for i, n in enumerate(names)],
                               "Company_Key long, CompanyName string, cvr string, CLTVtodateProfit decimal(18,2),"
                               " CLTVtogo540Profit decimal(18,2)").repartition(3)
    path = EC.write(df, f"{scratch}/european")
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    lines = "".join(open(f"{path}/{p}", encoding="utf-8").read() for p in parts).splitlines()
    assert lines[0] == EC.EXPORT_HEADER and len(lines) == 7
    back = {r["company_key"]: r["company_name"] for r in EC.load_exports(_lines(spark, lines)).collect()}
    assert back == dict(enumerate(names))


def test_bad_header_is_quarantined(spark):
    df = _lines(spark, ["Company_Key;Name;cvr;A;B", "1;x;2;3;4"])
    assert [r["reason"] for r in EC.quarantine_exports(df).collect()] == ["header"]
    assert EC.load_exports(df).count() == 1


def test_amount_formatting(spark):
    df = spark.createDataFrame([(Decimal("1234.50"),), (Decimal("1000.00"),), (Decimal("-0.25"),),
                                (None,), (Decimal("0.00"),)], "v decimal(28,2)")
    got = [r[0] for r in df.select(EC.format_amount(F.col("v"))).collect()]
    assert got == ["1234,5", "1000", "-0,25", "NA", "0"]


def test_rollup_lines_read_back(spark, sf001):
    rollup = rollup_jobs.company_rollup(spark, sf001)
    lines = export_jobs.rollup_lines(rollup)
    ordered = [r["line"] for r in lines.orderBy("line_no").collect()]
    assert ordered[0] == EC.EXPORT_HEADER
    back = EC.load_exports(lines.select(F.lit("r.csv").alias("file_name"), "line_no", "line"))
    got = sorted((r["company_key"], r["company_name"], r["cvr"], r["cltv_todate_profit"],
                  r["cltv_togo540_profit"]) for r in back.collect())
    want = sorted(tuple(r) for r in rollup.collect())
    assert got == want
    names = [r["company_name"] for r in back.orderBy("line_no").collect()]
    present = [n for n in names if n is not None]
    assert present == sorted(present) and names[len(present):] == [None] * (len(names) - len(present))


def test_order_extract_round_trip(spark, odd_dir, scratch):
    back = export_jobs.order_extract(spark, odd_dir, output_dir=f"{scratch}/order_extract")
    from clvforge.sources.tables import Tables
    t = Tables(spark, odd_dir)
    want = (t.order_fact.where("company_key > 0")
            .join(t.company_dim.select("company_key", "company_name", "cvr"), "company_key")
            .select(*back.columns))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_customer_sketches_take_room_by_their_customers(spark, tmp_path):
    rows = spark.range(40_000).selectExpr("id as order_id", "1 as date_ordered_key", "id + 1 as customer_key",
                                          "if(id < 20000, 1, id) as company_key", "0.0 as net_revenue", "0.0 as profit",
                                          "timestamp'2024-01-01' as loaded_at")
    rows.select(*[F.col(f.name).cast(f.dataType) for f in ORDER_FACT]).write.parquet(f"{tmp_path}/order_fact.parquet")
    counts = export_jobs.company_customer_count_approx(spark, str(tmp_path))
    found = {r.company_key: (r.rows, r.customers) for r in counts.collect()}
    assert len(found) == 20_001 and found.pop(1) == (20_000, pytest.approx(20_000, rel=0.05))
    assert set(found.values()) == {(1, 1)}
    # Fixed registers for each company would be columns of the hash table.
    assert "ObjectHashAggregate" in counts._jdf.queryExecution().executedPlan().toString()
