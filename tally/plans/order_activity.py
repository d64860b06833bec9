"""How many customers and orders the shop had over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators.ranges import distinct_in_ranges, month_of, summarise_days
from tally.plans.tables import ORDER_LOG, load
from tally.workspace import fresh_dir

STATUSES = (
    "PENDING", "PENDING_PAYMENT", "PROCESSING", "ON_HOLD", "SHIPPED", "COMPLETE", "CLOSED", "CANCELLED", "REFUNDED",
)


def write_daily_customers(orders: DataFrame, path: str) -> None:
    """Append one summary of the active customers per order date to the table at ``path``."""
    summarise_days(orders, "order_date", "customer_id").coalesce(1).write.mode("append").parquet(path)


def active_customers_by_range(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct customers active in each range of whole months, from small daily summaries.

    The order log is read once, to write the summaries.  Any other range can then be answered from the same
    table by ``distinct_in_ranges``.
    """
    path = out_dir or fresh_dir(spark, "daily_customers")
    write_daily_customers(load(spark, data_dir, ORDER_LOG), path)
    days = spark.read.parquet(path)
    # one row per calendar month, so this window is small whatever the size of the log
    later = Window.orderBy("month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    months = days.select(month_of("day").alias("month")).distinct().withColumn("ends", F.collect_list("month").over(later))
    ranges = months.select(F.col("month").alias("first_day"), F.explode("ends").alias("end"))
    found = distinct_in_ranges(days, ranges.select("first_day", F.last_day("end").alias("last_day")))
    return found.select(
        F.col("first_day").alias("from_month"),
        month_of("last_day").alias("to_month"),
        F.col("items_est").alias("customers_est"),
    )


def order_status_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order records per month of order (rows) and status (columns), exact repeats counted once.

    The columns are the shop's statuses in lower case, whether or not any record has them, then ``other``
    for unknown and missing ones and ``total``.  Spelling variants of a status count together.
    """
    status = F.upper(F.trim("order_status"))
    known = F.when(status.isin(*STATUSES), F.lower(status)).otherwise("other")
    columns = [*map(str.lower, STATUSES), "other"]
    counts = (
        load(spark, data_dir, ORDER_LOG)
        .select("order_id", "loaded_at", month_of("order_date").alias("month"), known.alias("status"))
        .distinct()
        .groupBy("month")
        .pivot("status", columns)
        .count()
        .fillna(0, columns)
    )
    return counts.withColumn("total", sum((F.col(c) for c in columns), F.lit(0).cast("bigint")))


ORDER_STATUS_MATRIX_SQL = """
SELECT date_trunc('month', order_date)::DATE AS month,
       count(*) FILTER (WHERE s = 'PENDING') AS pending,
       count(*) FILTER (WHERE s = 'PENDING_PAYMENT') AS pending_payment,
       count(*) FILTER (WHERE s = 'PROCESSING') AS processing,
       count(*) FILTER (WHERE s = 'ON_HOLD') AS on_hold,
       count(*) FILTER (WHERE s = 'SHIPPED') AS shipped,
       count(*) FILTER (WHERE s = 'COMPLETE') AS complete,
       count(*) FILTER (WHERE s = 'CLOSED') AS closed,
       count(*) FILTER (WHERE s = 'CANCELLED') AS cancelled,
       count(*) FILTER (WHERE s = 'REFUNDED') AS refunded,
       count(*) FILTER (WHERE s IS NULL OR s NOT IN ('PENDING', 'PENDING_PAYMENT', 'PROCESSING', 'ON_HOLD', 'SHIPPED',
                                                     'COMPLETE', 'CLOSED', 'CANCELLED', 'REFUNDED')) AS other,
       count(*) AS total
FROM (SELECT DISTINCT order_id, loaded_at, order_date, upper(trim(order_status)) AS s FROM shop_orders)
GROUP BY 1
""".strip()
