"""Nested customer profiles from JSON Lines, and their agreement with the customer export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.operators import latest_per_key
from tally.plans.orders import latest_order_states
from tally.plans.tables import ORDER_LOG, SHOPPER_PROFILES, SHOPPERS, load
from tally.sources import read_json_lines
from tally.sources.files import parse_json_lines
from tally.sources.records import is_json_object
from tally.streaming.ingest import CUSTOMER_PROFILE_SCHEMA
from tally.workspace import fresh_dir


def read_customer_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Profiles under the declared nested schema: id, fullname struct and city."""
    return read_json_lines(spark, path, CUSTOMER_PROFILE_SCHEMA)


def shopper_profile_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose profile lines disagree with the export's first and last name.

    Profile lines (the ``shopper_json`` table, one JSON object per row) are bound by key; a line
    matches when its fullname equals the export's (first, last) name exactly, a missing or
    NULL part never matching.  One row per customer present in both with at least one line
    that does not match: ``n_profiles`` lines in all, ``n_matching`` of them matching.  Profile
    lines are first counted per (customer, name) and the export reduced to one row per
    customer, so repeated lines reach the join as one row.
    """
    profiles = parse_json_lines(load(spark, data_dir, SHOPPER_PROFILES), CUSTOMER_PROFILE_SCHEMA)
    names = (
        load(spark, data_dir, SHOPPERS)
        .select("customer_id", F.struct(F.col("customer_fname").alias("firstname"),
                                        F.col("customer_lname").alias("lastname")).alias("name"))
        .distinct()
    )
    per_customer = (
        profiles.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "fullname")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    matched = per_customer.join(names, "customer_id").select(
        "customer_id",
        "lines",
        (F.col("fullname.firstname") == F.col("name.firstname"))
        & (F.col("fullname.lastname") == F.col("name.lastname")),
    ).toDF("customer_id", "lines", "same")
    return (
        matched.groupBy("customer_id")
        .agg(
            F.sum("lines").alias("n_profiles"),
            F.sum(F.when(F.col("same"), F.col("lines")).otherwise(0)).alias("n_matching"),
        )
        .where(F.col("n_matching") < F.col("n_profiles"))
    )


SHOPPER_PROFILE_MISMATCHES_SQL = """
WITH p AS (
  SELECT CASE WHEN json_type(j, 'customer_id') IN ('BIGINT', 'UBIGINT') THEN (j->>'customer_id')::BIGINT END
           AS customer_id,
         CASE WHEN json_type(j, 'fullname') = 'OBJECT' THEN j->'fullname'->>'firstname' END AS firstname,
         CASE WHEN json_type(j, 'fullname') = 'OBJECT' THEN j->'fullname'->>'lastname' END AS lastname
  FROM (SELECT CASE WHEN json_valid(value) THEN value END::JSON AS j FROM shopper_json)),
s AS (SELECT DISTINCT customer_id, customer_fname, customer_lname FROM shoppers)
SELECT p.customer_id, count(*) AS n_profiles,
       count(*) FILTER (WHERE p.firstname = s.customer_fname AND p.lastname = s.customer_lname) AS n_matching
FROM p JOIN s ON p.customer_id = s.customer_id
GROUP BY 1
HAVING count(*) FILTER (WHERE p.firstname = s.customer_fname AND p.lastname = s.customer_lname) < count(*)
""".strip()


def arrived_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile line with its number and time of arrival: customer_id, firstname, lastname, city."""
    bound = F.when(is_json_object("value"), F.from_json("value", CUSTOMER_PROFILE_SCHEMA))
    lines = load(spark, data_dir, "profile_arrivals").select("line_no", "received_at", bound.alias("profile"))
    names = ("profile.customer_id", "profile.fullname.firstname", "profile.fullname.lastname", "profile.city")
    return lines.select("line_no", "received_at", *names)


def customer_master_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the customer master brought up to date with each customer's newest profile, and return it.

    Customers whom the export lacks are added.  A value that the newest profile does not have stays as
    exported.  Lines that name no customer go to ``set_aside`` beside the ``customers`` table.  Merging the
    same lines again changes nothing.
    """
    path = out_dir or fresh_dir(spark, "customer_master")
    lines = arrived_profiles(spark, data_dir)
    lines.where("customer_id IS NULL").write.parquet(f"{path}/set_aside")
    newest = latest_per_key(lines.where("customer_id IS NOT NULL").drop("received_at"), "customer_id", "line_no")
    exported = load(spark, data_dir, SHOPPERS).select(
        "customer_id", "customer_fname", "customer_lname", "customer_city", "customer_state"
    )
    refreshed = exported.distinct().join(newest, "customer_id", "full").select(
        "customer_id",
        F.coalesce("firstname", "customer_fname").alias("customer_fname"),
        F.coalesce("lastname", "customer_lname").alias("customer_lname"),
        F.coalesce("city", "customer_city").alias("customer_city"),
        "customer_state",
        F.col("line_no").alias("profile_line"),
    )
    refreshed.write.parquet(f"{path}/customers")
    return spark.read.schema(refreshed.schema).parquet(f"{path}/customers")


CUSTOMER_MASTER_REFRESH_SQL = """
WITH p AS (
  SELECT line_no,
         CASE WHEN json_type(j, 'customer_id') IN ('BIGINT', 'UBIGINT') THEN (j->>'customer_id')::BIGINT END
           AS customer_id,
         CASE WHEN json_type(j, 'fullname') = 'OBJECT' THEN j->'fullname'->>'firstname' END AS firstname,
         CASE WHEN json_type(j, 'fullname') = 'OBJECT' THEN j->'fullname'->>'lastname' END AS lastname,
         j->>'city' AS city
  FROM (SELECT line_no, CASE WHEN json_valid(value) THEN value END::JSON AS j FROM profile_arrivals)),
newest AS (SELECT * FROM p WHERE customer_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no DESC) = 1),
s AS (SELECT DISTINCT customer_id, customer_fname, customer_lname, customer_city, customer_state FROM shoppers)
SELECT coalesce(s.customer_id, n.customer_id), coalesce(firstname, customer_fname),
       coalesce(lastname, customer_lname), coalesce(city, customer_city), customer_state, line_no
FROM s FULL JOIN newest n ON s.customer_id = n.customer_id
""".strip()


def order_profile_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its customer's profile as it stood when the order was placed.

    A profile is in force from its arrival until the customer's next one; of lines that arrive together the
    last counts.  So each order meets one profile at most, and later changes never move it.
    """
    following = Window.partitionBy("customer_id").orderBy("received_at")
    in_force = (
        arrived_profiles(spark, data_dir)
        .where("customer_id IS NOT NULL")
        .groupBy("customer_id", "received_at")
        .agg(F.max(F.struct("line_no", "firstname", "lastname", "city")).alias("profile"))
        .withColumn("until", F.lead("received_at").over(following))
        .withColumnRenamed("customer_id", "of_customer")
    )
    orders = latest_order_states(load(spark, data_dir, ORDER_LOG)).select("order_id", "customer_id", "order_date")
    meets = F.expr("customer_id = of_customer AND order_date >= received_at AND (until IS NULL OR order_date < until)")
    return orders.join(in_force, meets, "left").select(
        *orders.columns, F.col("profile.line_no").alias("profile_line"), "profile.firstname", "profile.lastname", "profile.city"
    )


ORDER_PROFILE_AT_TIME_SQL = """
WITH p AS (
  SELECT line_no, received_at,
         CASE WHEN json_type(j, 'customer_id') IN ('BIGINT', 'UBIGINT') THEN (j->>'customer_id')::BIGINT END
           AS of_customer,
         CASE WHEN json_type(j, 'fullname') = 'OBJECT' THEN j->'fullname'->>'firstname' END AS firstname,
         CASE WHEN json_type(j, 'fullname') = 'OBJECT' THEN j->'fullname'->>'lastname' END AS lastname,
         j->>'city' AS city
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END::JSON AS j FROM profile_arrivals)),
o AS (SELECT order_id, customer_id, order_date FROM shop_orders
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1)
SELECT order_id, customer_id, order_date, line_no, firstname, lastname, city
FROM o LEFT JOIN p ON of_customer = customer_id AND received_at <= order_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, line_no DESC) = 1
""".strip()
