"""Customers seen across all tables: their orders, profiles and home cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.residents import RESIDENT_RECORDS_LOAD_SQL, bind_residents
from tally.plans.tables import ORDER_LOG, RESIDENTS, SHOPPER_PROFILES, SHOPPERS, load
from tally.sources.files import parse_json_lines
from tally.streaming.ingest import CUSTOMER_PROFILE_SCHEMA


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer of the export with order activity and the number of profile lines.

    Customers without orders are included; ``last_status`` is that of the latest arrival.  Orders and
    profiles are reduced to one row per customer before they are joined.
    """
    shoppers = load(spark, data_dir, SHOPPERS)
    customers = shoppers.select("customer_id", "customer_fname", "customer_lname", "customer_state").distinct()
    latest = F.max(F.struct("loaded_at", "order_id", "order_status"))
    orders = (
        load(spark, data_dir, ORDER_LOG)
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("n_orders"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
            latest["order_status"].alias("last_status"),
        )
    )
    profiles = parse_json_lines(load(spark, data_dir, SHOPPER_PROFILES), CUSTOMER_PROFILE_SCHEMA)
    lines = profiles.groupBy("customer_id").agg(F.count("*").alias("n_profiles"))
    return (
        customers.join(orders, "customer_id", "left").join(lines, "customer_id", "left").fillna(0, ["n_orders", "n_profiles"])
    )


CUSTOMER_OVERVIEW_SQL = """
WITH c AS (SELECT DISTINCT customer_id, customer_fname, customer_lname, customer_state FROM shoppers),
latest AS (
  SELECT customer_id, order_status FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC, order_id DESC) = 1),
o AS (
  SELECT customer_id, count(DISTINCT order_id) AS n_orders, min(order_date) AS first_order, max(order_date) AS last_order
  FROM shop_orders GROUP BY 1),
p AS (
  SELECT CASE WHEN json_type(j, 'customer_id') IN ('BIGINT', 'UBIGINT') THEN (j->>'customer_id')::BIGINT END
           AS customer_id, count(*) AS n_profiles
  FROM (SELECT CASE WHEN json_valid(value) THEN value END::JSON AS j FROM shopper_json) GROUP BY 1)
SELECT c.*, coalesce(n_orders, 0) AS n_orders, first_order, last_order, latest.order_status AS last_status,
       coalesce(n_profiles, 0) AS n_profiles
FROM c LEFT JOIN o USING (customer_id) LEFT JOIN latest USING (customer_id) LEFT JOIN p USING (customer_id)
""".strip()


def city_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers against residents per city, to see where the shop is strong and what it misses.

    City names are compared trimmed and in lower case; rows without one are left out.
    """

    def by_city(rows: DataFrame, city: str) -> DataFrame:
        return rows.withColumn("city", F.lower(F.trim(city))).where("city <> ''").groupBy("city")

    shoppers = load(spark, data_dir, SHOPPERS).select("customer_id", "customer_city")
    customers = by_city(shoppers, "customer_city").agg(F.count_distinct("customer_id").alias("customers"))
    residents = by_city(bind_residents(load(spark, data_dir, RESIDENTS)), "city").agg(F.count("*").alias("residents"))
    return (
        customers.join(residents, "city", "full")
        .fillna(0, ["customers", "residents"])
        .withColumn("share", F.try_divide("customers", "residents"))
    )


CITY_MARKET_SHARE_SQL = f"""
WITH c AS (
  SELECT lower(trim(customer_city, ' ')) AS city, count(DISTINCT customer_id) AS customers FROM shoppers GROUP BY 1),
r AS (SELECT lower(trim(city, ' ')) AS city, count(*) AS residents FROM ({RESIDENT_RECORDS_LOAD_SQL}) GROUP BY 1)
SELECT city, coalesce(customers, 0) AS customers, coalesce(residents, 0) AS residents,
       coalesce(customers, 0) / nullif(residents, 0) AS share
FROM (SELECT * FROM c WHERE city <> '') FULL JOIN (SELECT * FROM r WHERE city <> '') USING (city)
""".strip()
