"""One orders table from both feeds: the status log and the headerless orders export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions import clean_code
from tally.plans.order_text import ORDER_CSV_SCHEMA, order_csv_declared
from tally.plans.orders import latest_order_states
from tally.plans.tables import ORDER_LOG, load
from tally.workspace import ensure_checkpoint_dir, fresh_dir

UNIFIED_SCHEMA = f"{ORDER_CSV_SCHEMA}, source string"


def _cleaned(orders: DataFrame) -> DataFrame:
    """Orders with a calendar date and a cleaned status; an empty status is NULL."""
    status = F.nullif(clean_code("order_status"), F.lit(""))
    return orders.select("order_id", F.to_date("order_date").alias("order_date"), "customer_id", status.alias("order_status"))


def orders_unified_load(spark: SparkSession, data_dir: str, export_path: str, out_dir: str | None = None) -> DataFrame:
    """Land the stored order log and the export's CSV files as one table, one row per order.

    The log's latest state of an order wins.  Other orders come from the export if all of its rows for
    them agree.  Export rows that contradict each other or have no order id are set aside; read them
    with ``set_aside_orders``.
    """
    target = out_dir or fresh_dir(spark, "orders_unified")
    ensure_checkpoint_dir(spark)
    log = _cleaned(latest_order_states(load(spark, data_dir, ORDER_LOG))).withColumn("source", F.lit("log"))
    export = order_csv_declared(spark, export_path)

    version = F.struct("order_date", "customer_id", "order_status")
    versions = (
        _cleaned(export)
        .where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.min(version).alias("version"), F.min(version).eqNullSafe(F.max(version)).alias("agrees"))
        .join(log, "order_id", "left_anti")
        .checkpoint()  # read for both tables
    )
    agreed = versions.where("agrees").select("order_id", "version.*", F.lit("export").alias("source"))
    log.union(agreed).write.mode("errorifexists").parquet(f"{target}/orders")

    contradictory = export.join(versions.where("NOT agrees"), "order_id", "left_semi")
    export.where("order_id IS NULL").union(contradictory).write.mode("errorifexists").parquet(f"{target}/set_aside")
    return spark.read.schema(UNIFIED_SCHEMA).parquet(f"{target}/orders")


def set_aside_orders(spark: SparkSession, target: str) -> DataFrame:
    """The export rows that a load into ``target`` did not trust, as they were read."""
    return spark.read.schema(ORDER_CSV_SCHEMA).parquet(f"{target}/set_aside")
