"""Declared schemas of the warehouse tables and a reader that applies them.

Reading with a declared schema avoids schema inference on large folders and
fails fast when a column changes type upstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

ORDER_FACT = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("date_ordered_key", T.IntegerType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("company_key", T.LongType()),
    T.StructField("net_revenue", MONEY),
    T.StructField("profit", MONEY),
    T.StructField("loaded_at", T.TimestampType()),
])

CUSTOMER_DIM = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("segment", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("cvr", T.StringType()),
    T.StructField("cltv_todate_revenue", MONEY),
    T.StructField("cltv_todate_profit", MONEY),
    T.StructField("cltv_togo360_revenue", MONEY),
    T.StructField("cltv_togo360_profit", MONEY),
    T.StructField("cltv_togo540_profit", MONEY),
])

CUSTOMER_CLTV = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("cltv_todate_revenue", MONEY),
    T.StructField("cltv_todate_profit", MONEY),
    T.StructField("cltv_togo360_revenue", MONEY),
    T.StructField("cltv_togo360_profit", MONEY),
    T.StructField("cltv_togo720_revenue", MONEY),
    T.StructField("cltv_togo720_profit", MONEY),
])

COMPANY_DIM = T.StructType([
    T.StructField("company_key", T.LongType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("cvr", T.StringType()),
])

COMPANY_TRADE_CODE = T.StructType([
    T.StructField("company_key", T.LongType()),
    T.StructField("trade_code_key", T.LongType()),
    T.StructField("weighting_factor", T.DecimalType(5, 4)),
])

TRADE_CODE_DIM = T.StructType([
    T.StructField("trade_code_key", T.LongType()),
    T.StructField("trade_code", T.StringType()),
    T.StructField("trade_code_name", T.StringType()),
    T.StructField("section", T.StringType()),
])

CLTV_EXPORT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "order_fact": ORDER_FACT,
    "customer_dim": CUSTOMER_DIM,
    "customer_cltv": CUSTOMER_CLTV,
    "company_dim": COMPANY_DIM,
    "company_trade_code": COMPANY_TRADE_CODE,
    "trade_code_dim": TRADE_CODE_DIM,
    "cltv_export_lines": CLTV_EXPORT_LINES,
}

CUSTOMER_MART_MEASURES = [
    "cltv_todate_revenue", "cltv_todate_profit",
    "cltv_togo360_revenue", "cltv_togo360_profit",
    "cltv_togo720_revenue", "cltv_togo720_profit",
]


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table: a Parquet file or folder named after the table."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one warehouse table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the warehouse tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
