"""Semicolon-separated files with decimal commas, as exported for spreadsheet
users in Denmark: reading raw export lines into typed rows, and rendering rows
back into such lines.

Parsing works on the raw text lines as rows of a DataFrame, so a large export
is split across tasks like any other table, and every line that cannot be read
is set aside with the first reason it fails instead of stopping the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header of a company value export, in file column order.
EXPORT_HEADER = "Company_Key;CompanyName;cvr;CLTVtodateProfit;CLTVtogo540Profit"
EXPORT_FIELDS = 5

_INTEGER = r"^-?[0-9]+$"
_AMOUNT = r"^-?(?:[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+)(?:,[0-9]{1,2})?$"

REASON_HEADER = "header"
REASON_FIELDS = "fields"
REASON_KEY = "key"
REASON_AMOUNT = "amount"


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, r"^\uFEFF", ""), r"\r$", "")


def split_fields(text: Column, separator: str = ";") -> Column:
    """Fields of a well-formed line (quotes kept); null when quoting is broken."""
    # A line is matched with a separator put before it, so that each field takes
    # exactly one. Possessive repeats keep long quoted names off the call stack.
    field = rf'"[^"]*+(?:""[^"]*+)*+"|[^{separator}"]*+'
    line = F.concat(F.lit(separator), text)
    return F.when(line.rlike(rf"^(?:{separator}(?:{field}))++$"),
                  F.regexp_extract_all(line, F.lit(rf"{separator}({field})"), 1))


def field_value(raw: Column) -> Column:
    """Field text: quotes removed and doubled quotes undone; unquoted NA is null."""
    quoted = raw.startswith('"')
    inner = F.regexp_extract(raw, '(?s)^"(.*)"$', 1)
    return (F.when(quoted, F.regexp_replace(inner, '""', '"'))
            .when(raw == "NA", F.lit(None).cast("string"))
            .otherwise(raw))


def parse_amount(raw: Column) -> Column:
    """Decimal-comma amount text as decimal(18,2); null for NA or bad text."""
    plain = F.translate(F.regexp_replace(raw, r"\.", ""), ",", ".")
    return F.when(raw.rlike(_AMOUNT), plain.try_cast("decimal(18,2)"))


def parse_key(text: Column) -> Column:
    """Whole-number text as bigint; null for NA or bad text."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def _with(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once per row.

    The optimizer merges plain projections and filters, and would repeat the
    value wherever it is used; it does not merge them across an ``explode``."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def classify_export_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line with its parsed ``values`` and reason (null when
    the line is a valid data row or a good header)."""
    base = _with(lines.select("file_name", "line_no", "line"), "text", clean_line(F.col("line")))
    is_header = F.col("line_no") == 1
    fields = _with(base.where(is_header | (F.trim(F.col("text")) != "")), "fields", split_fields(F.col("text")))
    names = ["key", "company_name", "cvr", "todate", "togo540"]
    texts = _with(fields, "texts", F.struct(*[field_value(F.get("fields", F.lit(i))).alias(n) for i, n in enumerate(names)]))
    t = F.col("texts")
    parsed = _with(texts, "values", F.struct(
        parse_key(t["key"]).alias("company_key"), t["company_name"].alias("company_name"), t["cvr"].alias("cvr"),
        parse_amount(t["todate"]).alias("cltv_todate_profit"), parse_amount(t["togo540"]).alias("cltv_togo540_profit")))
    v = F.col("values")
    reason = (F.when(is_header, F.when(F.col("text") != EXPORT_HEADER, F.lit(REASON_HEADER)))
              .when(F.coalesce(F.size("fields"), F.lit(-1)) != EXPORT_FIELDS, F.lit(REASON_FIELDS))
              .when(t["key"].isNotNull() & v["company_key"].isNull(), F.lit(REASON_KEY))
              .when((t["todate"].isNotNull() & v["cltv_todate_profit"].isNull())
                    | (t["togo540"].isNotNull() & v["cltv_togo540_profit"].isNull()), F.lit(REASON_AMOUNT)))
    return parsed.withColumn("reason", reason)


def load_exports(lines: DataFrame) -> DataFrame:
    """Typed rows of every valid data line of the exports."""
    rows = classify_export_lines(lines).where((F.col("line_no") > 1) & F.col("reason").isNull())
    return rows.select("file_name", "line_no", "values.*")


def quarantine_exports(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read as company value rows, with the first reason."""
    return (classify_export_lines(lines).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))


# ------------------------------------------------------------------ rendering

def format_amount(value: Column) -> Column:
    """Decimal as text with a decimal comma, no grouping and trailing zero
    decimals dropped (1234.50 -> 1234,5; 1000.00 -> 1000); NA for null."""
    text = value.cast("string")
    trimmed = F.when(text.contains("."),
                     F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")).otherwise(text)
    return F.coalesce(F.translate(trimmed, ".", ","), F.lit("NA"))


def format_text(value: Column, separator: str = ";") -> Column:
    """Text field, quoted with doubled inner quotes when it holds the
    separator, '"' or a line break, or is the text NA; NA for null."""
    needs_quotes = value.rlike(f'[{separator}"\r\n]') | (value == "NA")
    quoted = F.concat(F.lit('"'), F.regexp_replace(value, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(value), F.lit("NA"))


def format_field(df: DataFrame, name: str) -> Column:
    """Decimals as amounts, floating-point numbers with all their digits and a
    decimal comma (an exponent where it is shorter), the rest as text."""
    dtype = dict(df.dtypes)[name]
    col = F.col(name)
    if dtype.startswith("decimal"):
        return format_amount(col)
    if dtype in ("double", "float"):
        return F.coalesce(F.translate(col.cast("string"), ".", ","), F.lit("NA"))
    return format_text(col) if dtype == "string" else F.coalesce(col.cast("string"), F.lit("NA"))


def render(df: DataFrame) -> Column:
    """A row's line."""
    return F.concat_ws(";", *[format_field(df, n) for n in df.columns])


def write(df: DataFrame, path: str) -> str:
    """Write ``df`` as semicolon-separated text with decimal commas.

    The header is the first line of the first part file; the parts are written
    in parallel and make up the file in name order.
    """
    first = df.sparkSession.createDataFrame([(";".join(df.columns),)], "line string").coalesce(1)
    first.unionByName(df.select(render(df).alias("line"))).write.mode("errorifexists").text(path)
    return path
