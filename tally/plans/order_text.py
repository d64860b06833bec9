"""Jobs over the headerless orders export.

The export arrives two ways: as lines of text (the table ``order_text``, one line per row) and
as CSV files.  Strict jobs split each line on every comma and refuse anything that is not
written exactly; CSV jobs honour quotes and turn unparsable fields into NULL.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import split_literal, strict_long
from tally.operators import fields_per_row, group_count
from tally.plans.tables import ORDER_TEXT, load
from tally.sources import (
    ORDER_LINE_FIELDS,
    LandedLines,
    land_lines,
    parse_lines_strict,
    quarantine_lines,
    read_csv_declared,
    read_csv_headerless_inferred,
    read_text_lines,
)
from tally.workspace import fresh_dir

logger = logging.getLogger(__name__)

# The orders CSV as declared: the date keeps only its calendar day.
ORDER_CSV_SCHEMA = "order_id bigint, order_date date, customer_id bigint, order_status string"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, ORDER_TEXT)


# --- strict parsing of text lines --------------------------------------------------------------

def land_order_lines(lines: DataFrame, out_dir: str) -> LandedLines:
    """Parse order lines strictly and write good rows and quarantined lines in one pass."""
    return land_lines(parse_lines_strict(lines, ORDER_LINE_FIELDS), out_dir)


def report_landing(spark: SparkSession, landed: LandedLines) -> tuple[int, int]:
    """Log and return the good and bad line counts of a landed load.

    Counts observed during the write are used when present; otherwise they are read back.
    """
    if landed.good_lines is not None and landed.bad_lines is not None:
        good, bad = landed.good_lines, landed.bad_lines
    else:
        good, bad = landed.counts(spark).first()
    logger.info("order lines landed at %s: %d good, %d quarantined", landed.path, good, bad)
    return good, bad


def order_text_typed_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Good order lines as a typed table; bad lines go to the quarantine beside it.

    The good and bad line counts are logged once the load is written.
    """
    landed = land_order_lines(_lines(spark, data_dir), out_dir or fresh_dir(spark, "order_text_typed_load"))
    report_landing(spark, landed)
    return landed.good(spark)


def order_text_status_counts(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Good rows and distinct customers per status as parsed, bad lines set aside.

    The bad lines are written to a quarantine folder; the counts come straight from the parse
    (a second scan of the text is cheaper than landing and re-reading every good row).
    """
    parsed = parse_lines_strict(_lines(spark, data_dir), ORDER_LINE_FIELDS)
    target = quarantine_dir or fresh_dir(spark, "order_text_quarantine")
    logger.info("order lines quarantined at %s: %d", target, quarantine_lines(parsed, target))
    return parsed.where(F.col("ok")).groupBy("order_status").agg(
        F.count(F.lit(1)).alias("count"), F.count_distinct("customer_id").alias("customers")
    )


def order_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma-separated field of each line occurrence, empty fields kept."""
    return fields_per_row(_lines(spark, data_dir))


def order_text_customer_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct line with three or more fields: the third field and its strict integer value."""
    lines = _lines(spark, data_dir).select(F.col("value").alias("line")).distinct()
    parts = split_literal("line", ",")
    field = F.get(parts, 2)
    value = strict_long(field)
    return lines.where(F.size(parts) >= 3).select(
        "line", field.alias("field"), value.alias("customer_id"), value.isNotNull().alias("ok")
    )


# Field k (1-based) of a line split on every comma, NULL past the end.
def _part(k: int) -> str:
    return f"CASE WHEN len(string_split(value, ',')) >= {k} THEN string_split(value, ',')[{k}] END"


_DIGITS = "'^[+-]?[0-9]+$'"
ORDER_TEXT_TYPED_LOAD_SQL = f"""
SELECT TRY_CAST({_part(1)} AS BIGINT) AS order_id, {_part(2)} AS order_date,
       TRY_CAST({_part(3)} AS BIGINT) AS customer_id, {_part(4)} AS order_status
FROM order_text
WHERE len(string_split(value, ',')) >= 4
  AND regexp_matches({_part(1)}, {_DIGITS}) AND TRY_CAST({_part(1)} AS BIGINT) IS NOT NULL
  AND regexp_matches({_part(3)}, {_DIGITS}) AND TRY_CAST({_part(3)} AS BIGINT) IS NOT NULL
""".strip()

ORDER_TEXT_STATUS_COUNTS_SQL = f"""
SELECT order_status, count(*) AS "count", count(DISTINCT customer_id) AS customers
FROM ({ORDER_TEXT_TYPED_LOAD_SQL}) GROUP BY 1
""".strip()

ORDER_TEXT_FIELDS_SQL = """
WITH counted AS (SELECT value AS line, count(*) AS n FROM order_text GROUP BY 1),
occ AS (SELECT line, unnest(range(1, n + 1))::INTEGER AS occurrence FROM counted)
SELECT line, occurrence, (unnest(range(len(string_split(line, ','))))::INTEGER) AS pos,
       unnest(string_split(line, ',')) AS field
FROM occ
""".strip()

ORDER_TEXT_CUSTOMER_CAST_SQL = f"""
SELECT line, field,
       CASE WHEN regexp_matches(field, {_DIGITS}) THEN TRY_CAST(field AS BIGINT) END AS customer_id,
       (regexp_matches(field, {_DIGITS}) AND TRY_CAST(field AS BIGINT) IS NOT NULL) AS ok
FROM (SELECT DISTINCT value AS line, string_split(value, ',')[3] AS field
      FROM order_text WHERE len(string_split(value, ',')) >= 3)
""".strip()


# --- the same export as files ------------------------------------------------------------------

def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The export's files as one string row per line, blank lines kept."""
    return read_text_lines(spark, path)


def order_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """The export as headerless CSV with four positional columns and inferred types."""
    return read_csv_headerless_inferred(spark, path, n_fields=4)


def order_csv_declared(spark: SparkSession, path: str) -> DataFrame:
    """The export as headerless CSV under the declared order schema."""
    return read_csv_declared(spark, path, ORDER_CSV_SCHEMA)


def land_order_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Land the declared-schema CSV as a typed table in a new folder and return it."""
    target = out_dir or fresh_dir(spark, "order_csv")
    order_csv_declared(spark, path).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def write_orders_by_month(orders: DataFrame, target: str) -> None:
    """Write declared-schema orders partitioned by month, replacing only the months present.

    ``month`` is the first day of the order's month; orders without a date get their own
    partition.  Dynamic partition overwrite makes a rerun on the same input replace exactly
    the partitions it writes, so the folder never holds a load twice and other months stay.
    Rows are rebalanced by month first, so each month gets a few well-sized files whatever order
    the export is in.
    """
    (
        orders.withColumn("month", F.trunc("order_date", "month"))
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(target)
    )


def order_csv_partitioned_write(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Land the orders CSV by month into ``target`` (safe to rerun) and read the folder back."""
    write_orders_by_month(order_csv_declared(spark, path), target)
    return spark.read.schema(f"{ORDER_CSV_SCHEMA}, month date").parquet(target)


def order_csv_date_counts(spark: SparkSession, path: str) -> DataFrame:
    """Orders per (date, status) of the declared-schema CSV; NULLs are values."""
    return group_count(order_csv_declared(spark, path), "order_date", "order_status")
