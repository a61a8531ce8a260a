"""Company-name jobs: cleaned keys, sums by cleaned name and registration
number, neighbour relabelling, similar-name pairs and name clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.operators import names as N
from clvforge.session import keep
from clvforge.sources import european_csv, sinks
from clvforge.sources.tables import Tables


def customer_name_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned company name and name-and-number key per business customer."""
    return N.customer_name_keys(Tables(spark, tables_dir).customer_dim)


def name_cvr_clv_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart value summed per cleaned name and registration number."""
    t = Tables(spark, tables_dir)
    return N.name_cvr_sums(t.customer_dim, t.customer_cltv)


def consolidated(spark: SparkSession, tables_dir: str, threshold: float = 0.1) -> DataFrame:
    t = Tables(spark, tables_dir)
    return N.consolidate(N.name_cvr_sums(t.customer_dim, t.customer_cltv), threshold)


def company_name_consolidation(spark: SparkSession, tables_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    """Sums per cleaned name and number with near-identical names relabelled,
    also written as a semicolon-separated file with decimal commas."""
    result = keep(consolidated(spark, tables_dir))
    european_csv.write(result, output_dir or sinks.scratch_path(spark, "company_name_consolidation"))
    return result


def name_relabel_next(spark: SparkSession, tables_dir: str, threshold: float = 0.1) -> DataFrame:
    """Company-dimension names relabelled with the next name when nearly identical."""
    return N.company_dim_relabel(Tables(spark, tables_dir).company_dim, threshold)


def name_relabel_previous(spark: SparkSession, tables_dir: str, threshold: float = 0.9) -> DataFrame:
    """Consolidated companies relabelled with the previous row's company."""
    return N.relabel_with_previous(consolidated(spark, tables_dir), threshold)


def distinct_names_before_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct names before and after neighbour relabelling."""
    rows = consolidated(spark, tables_dir)
    return rows.agg(F.count_distinct("cleaned_name").alias("before"),
                    F.count_distinct("company").alias("after"))


def consolidated_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consolidated(spark, tables_dir).select(F.col("company").alias("name")).distinct()


def company_name_similarity(spark: SparkSession, tables_dir: str, threshold: float = 0.1) -> DataFrame:
    """Pairs of consolidated names within a character-set Jaccard distance."""
    return N.similar_names(consolidated_names(spark, tables_dir), threshold)


def company_name_clusters(spark: SparkSession, tables_dir: str, threshold: float = 0.1) -> DataFrame:
    """Consolidated names grouped by chains of near-identical pairs."""
    return N.name_clusters(consolidated_names(spark, tables_dir), threshold)


_NAME_KEYS_CTE = """
keys AS (
  SELECT customer_key,
         regexp_replace(lower(company_name), '[^\\p{L}]', '', 'g') AS cleaned_name,
         cvr
  FROM customer_dim WHERE segment IN ('BTB', 'BTI')
),
keyed AS (
  SELECT *, coalesce(cleaned_name, 'NA') || '_' || coalesce(cvr, 'NA') AS name_cvr FROM keys
)"""

CUSTOMER_NAME_KEYS_SQL = "WITH " + _NAME_KEYS_CTE + """
SELECT customer_key, cleaned_name, cvr, name_cvr,
       NOT (name_cvr = '_' OR contains(name_cvr, '_NA') OR contains(name_cvr, 'NA_')) AS kept
FROM keyed"""

NAME_CVR_CLV_SUMS_SQL = "WITH " + _NAME_KEYS_CTE + """
SELECT k.cleaned_name, k.cvr, CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(coalesce(m.cltv_todate_revenue, 0)) AS DECIMAL(28,2)) AS cltv_todate_revenue,
       CAST(sum(coalesce(m.cltv_todate_profit, 0)) AS DECIMAL(28,2)) AS cltv_todate_profit,
       CAST(sum(coalesce(m.cltv_togo360_revenue, 0)) AS DECIMAL(28,2)) AS cltv_togo360_revenue,
       CAST(sum(coalesce(m.cltv_togo360_profit, 0)) AS DECIMAL(28,2)) AS cltv_togo360_profit,
       CAST(sum(coalesce(m.cltv_togo720_revenue, 0)) AS DECIMAL(28,2)) AS cltv_togo720_revenue,
       CAST(sum(coalesce(m.cltv_togo720_profit, 0)) AS DECIMAL(28,2)) AS cltv_togo720_profit
FROM keyed k LEFT JOIN customer_cltv m ON m.customer_key = k.customer_key
WHERE NOT (k.name_cvr = '_' OR contains(k.name_cvr, '_NA') OR contains(k.name_cvr, 'NA_'))
GROUP BY k.cleaned_name, k.cvr"""


def _chars(col: str) -> str:
    """DuckDB: the distinct characters of a text as a list ([] for '')."""
    return f"(CASE WHEN {col} = '' THEN []::VARCHAR[] ELSE list_distinct(string_split({col}, '')) END)"


def _within_sql(a: str, b: str, num: int = 1, den: int = 10) -> str:
    """DuckDB: character-set Jaccard distance of a and b at most num/den."""
    shared = f"len(list_intersect({_chars(a)}, {_chars(b)}))"
    union = f"len(list_distinct(list_concat({_chars(a)}, {_chars(b)})))"
    return f"({union} * {den - num} <= {shared} * {den})"


def _distance_sql(a: str, b: str) -> str:
    shared = f"len(list_intersect({_chars(a)}, {_chars(b)}))"
    union = f"len(list_distinct(list_concat({_chars(a)}, {_chars(b)})))"
    return f"(CASE WHEN {union} = 0 THEN 0.0 ELSE 1.0 - CAST({shared} AS DOUBLE) / {union} END)"


_CONSOLIDATED_CTE = "WITH sums AS (" + NAME_CVR_CLV_SUMS_SQL + """),
ordered AS (
  SELECT *, lead(cleaned_name) OVER (ORDER BY cleaned_name, cvr) AS nxt FROM sums
),
consolidated AS (
  SELECT cleaned_name, cvr,
         CASE WHEN nxt IS NOT NULL AND """ + _within_sql("cleaned_name", "nxt") + """
              THEN nxt ELSE cleaned_name END AS company,
         cltv_todate_revenue, cltv_todate_profit, cltv_togo360_revenue, cltv_togo360_profit,
         cltv_togo720_revenue, cltv_togo720_profit
  FROM ordered
)"""

COMPANY_NAME_CONSOLIDATION_SQL = _CONSOLIDATED_CTE + """
SELECT * FROM consolidated"""

DISTINCT_NAMES_BEFORE_AFTER_SQL = _CONSOLIDATED_CTE + """
SELECT CAST(count(DISTINCT cleaned_name) AS BIGINT) AS before,
       CAST(count(DISTINCT company) AS BIGINT) AS after
FROM consolidated"""

NAME_RELABEL_PREVIOUS_SQL = _CONSOLIDATED_CTE + """,
prev AS (
  SELECT cleaned_name, cvr, company,
         lag(company) OVER (ORDER BY cleaned_name, cvr) AS previous_company
  FROM consolidated
)
SELECT cleaned_name, cvr, company, previous_company,
       CASE WHEN previous_company IS NULL THEN NULL
            WHEN """ + _within_sql("company", "previous_company", 9, 10) + """ THEN previous_company
            ELSE company END AS relabelled
FROM prev"""

COMPANY_NAME_SIMILARITY_SQL = _CONSOLIDATED_CTE + """,
names AS (SELECT DISTINCT company AS name FROM consolidated)
SELECT a.name AS name_a, b.name AS name_b, """ + _distance_sql("a.name", "b.name") + """ AS distance
FROM names a JOIN names b ON a.name < b.name
WHERE """ + _within_sql("a.name", "b.name")

NAME_RELABEL_NEXT_SQL = """
WITH names AS (
  SELECT DISTINCT regexp_replace(lower(company_name), '[^\\p{L}]', '', 'g') AS name
  FROM company_dim WHERE company_name IS NOT NULL
),
ordered AS (SELECT name, lead(name) OVER (ORDER BY name) AS next_name FROM names)
SELECT name, next_name,
       CASE WHEN next_name IS NOT NULL AND """ + _within_sql("name", "next_name") + """
            THEN next_name ELSE name END AS new_name
FROM ordered"""
