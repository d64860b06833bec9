"""Loading the project's tables from a data folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LOG = "shop_orders"
SHOPPERS = "shoppers"
SHOPPER_PROFILES = "shopper_json"
ORDER_TEXT = "order_text"
GRADEBOOK = "exam_marks"
RESIDENTS = "resident_records"
SEQUENCE_REQUESTS = "seq_bounds"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))
