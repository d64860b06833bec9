"""Jobs over the customer export: the Parquet table ``shoppers`` and its CSV form.

The CSV jobs take the export's path: one or more CSV files, each starting with a header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, ShortType

from tally.functions import clean_code, struct_cell
from tally.operators import group_count, repeated_keys, table_profile
from tally.plans.tables import SHOPPERS, load
from tally.sources import read_csv_declared, read_csv_with_header
from tally.workspace import fresh_dir

# The customer export as declared: the id is a number, every other field is text, so codes
# such as zip codes keep leading zeros and hyphens.
CUSTOMER_SCHEMA = (
    "customer_id bigint, customer_fname string, customer_lname string, customer_email string, "
    "customer_password string, customer_street string, customer_city string, "
    "customer_state string, customer_zipcode string"
)

CUSTOMERS_VIEW = "customers"


def _shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, SHOPPERS)


def shopper_state_clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers and rows per state code after trimming and upper-casing it."""
    return (
        _shoppers(spark, data_dir)
        .groupBy(clean_code("customer_state").alias("state"))
        .agg(F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("n_rows"))
    )


SHOPPER_STATE_CLEAN_COUNTS_SQL = """
SELECT upper(trim(customer_state, ' ')) AS state, count(DISTINCT customer_id) AS customers, count(*) AS n_rows
FROM shoppers GROUP BY 1
""".strip()


def shopper_repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids on more than one row, their copies, and whether all copies are equal."""
    return repeated_keys(_shoppers(spark, data_dir), "customer_id")


SHOPPER_REPEAT_REPORT_SQL = """
SELECT customer_id, count(*) AS copies, count(DISTINCT (customer_fname, customer_lname, customer_email,
       customer_password, customer_street, customer_city, customer_state, customer_zipcode)) = 1 AS identical
FROM shoppers GROUP BY 1 HAVING count(*) > 1
""".strip()


def preview_view(spark: SparkSession, df: DataFrame, view: str, order_col: str, n: int) -> DataFrame:
    """Register ``df`` as ``view`` (replacing any earlier one) and select ``n`` rows by SQL."""
    df.createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view} ORDER BY {order_col} LIMIT {int(n)}")


def shopper_view_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The customers with the smallest ids, by SQL over the view ``customers``."""
    return preview_view(spark, _shoppers(spark, data_dir), CUSTOMERS_VIEW, "customer_id", n)


SHOPPER_VIEW_PREVIEW_SQL = "SELECT * FROM shoppers ORDER BY customer_id LIMIT 5"


def shopper_fullname_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last name nested under one struct, as in the nested customer schema."""
    df = _shoppers(spark, data_dir)
    return df.select(
        "customer_id",
        struct_cell({"firstname": "customer_fname", "lastname": "customer_lname"}).alias("fullname"),
        F.col("customer_city").alias("city"),
    )


# --- the CSV export ----------------------------------------------------------------------------

def read_customer_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """The export with names from its header and types inferred from all values."""
    return read_csv_with_header(spark, csv_path, infer_types=True)


def widen_integers(df: DataFrame) -> DataFrame:
    """Store inferred 16- and 32-bit integer columns as bigint.

    Inference picks ``int`` while every id fits 32 bits and ``bigint`` once one does not; a
    landed table keeps one schema across loads by always storing 64-bit integers.
    """
    return df.select(
        *[
            F.col(f.name).cast("bigint") if isinstance(f.dataType, (ShortType, IntegerType)) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def land_customer_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Land the export as a typed Parquet table in a new folder (inferred types, integers as bigint)."""
    path = out_dir or fresh_dir(spark, "customer_csv")
    widen_integers(read_customer_csv(spark, csv_path)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def land_customer_csv_declared(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Land the export in a new folder under the declared schema: ids as bigint, codes as text."""
    path = out_dir or fresh_dir(spark, "customer_csv_declared")
    read_csv_declared(spark, csv_path, CUSTOMER_SCHEMA, header=True).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def customer_csv_profile(spark: SparkSession, csv_path: str) -> DataFrame:
    """Each column's header name and inferred type, the column count and the line count."""
    return table_profile(read_customer_csv(spark, csv_path), with_nulls=False)


def customer_csv_state_counts(spark: SparkSession, csv_path: str) -> DataFrame:
    """Lines per state exactly as written in the export; NULL state is one group."""
    return group_count(read_customer_csv(spark, csv_path), "customer_state")


# Zip code shapes, most specific first; anything else is 'other'.
ZIP_FORMATS = [
    ("five_digits", r"^[0-9]{5}$"),
    ("zip_plus_four", r"^[0-9]{5}-[0-9]{4}$"),
    ("four_digits", r"^[0-9]{4}$"),
]


def shopper_zipcode_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct customers per zip code shape; NULL zip codes form their own group.

    A validation of the export: four-digit codes are usually five-digit codes that lost a
    leading zero on a numeric round trip.
    """
    zip_code = F.col("customer_zipcode")
    shape = F.when(zip_code.isNull(), F.lit(None).cast("string"))
    for name, pattern in ZIP_FORMATS:
        shape = shape.when(zip_code.rlike(pattern), F.lit(name))
    shape = shape.otherwise(F.lit("other"))
    return (
        _shoppers(spark, data_dir)
        .groupBy(shape.alias("zip_format"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("customer_id").alias("customers"))
    )


SHOPPER_ZIPCODE_FORMATS_SQL = """
SELECT CASE WHEN customer_zipcode IS NULL THEN NULL
            WHEN regexp_matches(customer_zipcode, '^[0-9]{5}$') THEN 'five_digits'
            WHEN regexp_matches(customer_zipcode, '^[0-9]{5}-[0-9]{4}$') THEN 'zip_plus_four'
            WHEN regexp_matches(customer_zipcode, '^[0-9]{4}$') THEN 'four_digits'
            ELSE 'other' END AS zip_format,
       count(*) AS n_rows, count(DISTINCT customer_id) AS customers
FROM shoppers GROUP BY 1
""".strip()
