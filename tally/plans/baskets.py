"""Jobs over what orders contain (``lineitem`` with ``part``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.itemsets import frequent_itemsets
from tally.operators.ordered import keys_fit_tasks
from tally.operators.overlaps import daily_peaks
from tally.plans.tables import load

#: A set of products is frequent in at least this many orders, and in one of so many.
MIN_ORDERS = 10
MIN_SHARE = 1 / 5000


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of products that customers often buy in one order, and how much more often than by chance."""
    names = load(spark, data_dir, "part").select(F.col("p_partkey").alias("l_partkey"), F.col("p_name").alias("item"))
    lines = load(spark, data_dir, "lineitem").select(F.col("l_orderkey").alias("basket"), "l_partkey")
    return frequent_itemsets(lines.join(names, "l_partkey"), MIN_ORDERS, MIN_SHARE, whole_baskets=keys_fit_tasks(lines, "basket"))


def open_orders_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most orders open at the same moment of each day: from the order until its last line ships."""
    shipped = load(spark, data_dir, "lineitem").groupBy("l_orderkey").agg(F.max("l_shipdate").alias("closes"))
    orders = load(spark, data_dir, "orders").select("o_orderkey", F.col("o_orderdate").alias("opens"))
    open_orders = orders.join(shipped, orders["o_orderkey"] == shipped["l_orderkey"])
    return daily_peaks(open_orders).withColumnRenamed("peak", "peak_open")
