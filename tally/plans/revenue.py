"""What orders bring in, by time and by where customers live (``lineitem`` to ``region``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.tables import load


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per year, region and nation of the customers, with subtotals and the grand total in one table.

    ``level`` says which columns a row is grouped by, so a subtotal differs from a group of unknown values.
    Lines are summed per order before they are joined with anything.
    """
    amount = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    lines = load(spark, data_dir, "lineitem").groupBy("l_orderkey").agg(F.count("*").alias("lines"), F.sum(amount).alias("amount"))
    orders = load(spark, data_dir, "orders").select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("order_year"))
    customers = load(spark, data_dir, "customer").select("c_custkey", "c_nationkey")
    nations = load(spark, data_dir, "nation").select("n_nationkey", "n_regionkey", F.col("n_name").alias("nation"))
    regions = load(spark, data_dir, "region").select("r_regionkey", F.col("r_name").alias("region"))
    homes = nations.join(regions, F.expr("n_regionkey = r_regionkey"), "left")
    placed = (
        lines.join(orders, F.expr("l_orderkey = o_orderkey"), "left")
        .join(customers, F.expr("o_custkey = c_custkey"), "left")
        .join(homes, F.expr("c_nationkey = n_nationkey"), "left")
    )
    level = F.element_at(F.array(*map(F.lit, ("nation", "region", "", "year", "", "", "", "total"))), F.grouping_id().cast("int") + 1)
    sets = [["order_year", "region", "nation"], ["order_year", "region"], ["order_year"], []]
    columns = ["order_year", "region", "nation"]
    return placed.groupingSets(sets, *columns).agg(
        level.alias("level"), F.sum("lines").alias("n_lines"), F.sum("amount").alias("revenue")
    ).select("level", *columns, "n_lines", "revenue")


REVENUE_REPORT_SQL = """
WITH l AS (
  SELECT year(o_orderdate)::INT AS order_year, r_name AS region, n_name AS nation,
         l_extendedprice * (1 - l_discount) AS amount
  FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
  LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey)
SELECT 'nation', order_year, region, nation, count(*), sum(amount) FROM l GROUP BY ALL
UNION ALL SELECT 'region', order_year, region, NULL, count(*), sum(amount) FROM l GROUP BY ALL
UNION ALL SELECT 'year', order_year, NULL, NULL, count(*), sum(amount) FROM l GROUP BY ALL
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), sum(amount) FROM l
""".strip()
