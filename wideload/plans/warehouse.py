"""Jobs over the two-column warehouse table that the batch job loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideload.functions.report import row_text
from wideload.session import configure
from wideload.sources.tables import scan_table


def result_rows(spark: SparkSession, base: str) -> DataFrame:
    """The warehouse table, columns taken by position as (id, name)."""
    configure(spark)
    df = scan_table(spark, base, "result_rows")
    first, second = df.columns[0], df.columns[1]
    return df.select(F.col(first).cast("string").alias("id"), F.col(second).cast("string").alias("name"))


def table_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of rows, repeats and nulls included."""
    return result_rows(spark, base).agg(F.count(F.lit(1)).alias("row_count"))


def table_row_text(spark: SparkSession, base: str) -> DataFrame:
    """Each row in the batch job's printed form."""
    return result_rows(spark, base).select(row_text(F.col("id"), F.col("name")).alias("line"))


def result_id_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Ids (compared exactly) carrying two or more distinct values, NULL counting
    as one value."""
    rows = result_rows(spark, base).where(F.col("id").isNotNull())
    per_value = rows.groupBy("id", "name").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_value.groupBy("id").agg(F.sum("n").cast("bigint").alias("row_count"),
                                         F.count(F.lit(1)).alias("distinct_values"))
    return per_id.where(F.col("distinct_values") >= 2)


def result_rows_quality_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per column (id, value): rows, nulls, empties, padded texts, distinct
    non-null texts and the longest text in code points."""
    configure(spark)
    df = scan_table(spark, base, "result_rows")
    cols = df.columns[:2]
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "v")
    padded = (F.col("v") != "") & (F.col("v").startswith(" ") | F.col("v").endswith(" "))
    per_text = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    return per_text.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.col("v") == "", F.col("n")).otherwise(0)).cast("bigint").alias("empties"),
        F.sum(F.when(padded, F.col("n")).otherwise(0)).cast("bigint").alias("padded"),
        F.count("v").alias("distinct_values"),
        F.max(F.char_length("v")).cast("int").alias("max_chars"),
    )




# Equivalent SQL (DuckDB dialect, tables as views under their names) for the
# jobs above; the tests compare each job with its statement.
TABLE_ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS row_count FROM result_rows"

TABLE_ROW_TEXT_SQL = """
SELECT 'id:' || coalesce(id, 'null') || '    name:' || coalesce(value, 'null') AS line FROM result_rows
"""

RESULT_ID_CONFLICTS_SQL = """
SELECT id, count(*)::BIGINT AS row_count,
       (count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_values
FROM result_rows WHERE id IS NOT NULL
GROUP BY id
HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) >= 2
"""

RESULT_ROWS_QUALITY_PROFILE_SQL = """
WITH long AS (
  SELECT 'id' AS column_name, id AS v FROM result_rows
  UNION ALL
  SELECT 'value' AS column_name, value AS v FROM result_rows
)
SELECT column_name, count(*)::BIGINT AS rows, (count(*) - count(v))::BIGINT AS nulls,
       sum(CASE WHEN v = '' THEN 1 ELSE 0 END)::BIGINT AS empties,
       sum(CASE WHEN v <> '' AND (starts_with(v, ' ') OR ends_with(v, ' ')) THEN 1 ELSE 0 END)::BIGINT AS padded,
       count(DISTINCT v)::BIGINT AS distinct_values, max(length(v))::INTEGER AS max_chars
FROM long GROUP BY column_name
"""
