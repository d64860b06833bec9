"""What the order log tells over time: status periods, daily backlog and returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions import clean_code
from tally.operators.ordered import keys_fit_tasks, with_next, with_previous
from tally.plans.tables import ORDER_LOG, load
from tally.workspace import fresh_dir


def status_periods(log: DataFrame) -> DataFrame:
    """Each status of each order with the time from which and until which it held.

    Statuses are compared trimmed and upper-cased, NULL being one of them.  Arrivals that leave the
    status as it was start no new period.

    The log is partitioned and sorted by order once, which serves every step.  Only if some order fills a
    task are copies combined before the shuffle and histories cut by day.
    """
    arrivals = log.select("order_id", "loaded_at", clean_code("order_status").alias("order_status"))
    whole = keys_fit_tasks(log, "order_id")
    if whole:
        copies = Window.partitionBy("order_id", "loaded_at", "order_status").orderBy("loaded_at")
        arrivals = arrivals.repartition("order_id").withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    else:
        arrivals = arrivals.distinct()
    started = F.col("previous_loaded_at").isNull() | ~F.col("order_status").eqNullSafe(F.col("previous_order_status"))
    starts = with_previous(arrivals, "order_id", "loaded_at", ["order_status"], whole_keys=whole).where(started)
    return with_next(starts, "order_id", "loaded_at", ["order_status"], whole_keys=whole).select(
        "order_id",
        "order_status",
        F.col("loaded_at").alias("valid_from"),
        F.col("next_loaded_at").alias("valid_to"),
        F.col("next_loaded_at").isNull().alias("is_current"),
    )


def order_status_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history table of the order log, one row per order and status period, and return it."""
    periods = status_periods(load(spark, data_dir, ORDER_LOG))
    path = out_dir or fresh_dir(spark, "order_status_history")
    periods.write.mode("errorifexists").parquet(path)
    return spark.read.schema(periods.schema).parquet(path)


ORDER_STATUS_HISTORY_SQL = """
WITH arrivals AS (
  SELECT DISTINCT order_id, loaded_at, upper(trim(order_status, ' ')) AS order_status FROM shop_orders),
starts AS (
  SELECT * FROM arrivals
  WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)
  QUALIFY row_number() OVER w = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER w)
SELECT order_id, order_status, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
       lead(loaded_at) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY order_id ORDER BY loaded_at)
""".strip()


def order_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders standing in each status at the end of every day, to follow how work piles up.

    Each order is reduced to its last status of every day on which it arrived.  These changes are
    summed per day and status, and running totals over that small table fill the days in between.
    """
    arrival = F.struct("loaded_at", clean_code("order_status").alias("status"))
    day_ends = (
        load(spark, data_dir, ORDER_LOG)
        .groupBy("order_id", F.to_date("loaded_at").alias("day"))
        .agg(F.max(arrival)["status"].alias("status"))
    )
    # An order has at most one row per calendar day here, so its window stays small.
    in_order = Window.partitionBy("order_id").orderBy("day")
    changes = (
        day_ends.withColumn("left", F.lag(F.struct("status")).over(in_order))
        .select(
            "day",
            F.explode(
                F.array(
                    F.struct("status", F.lit(1).alias("change")),
                    F.struct(F.col("left.status"), F.when(F.col("left").isNotNull(), -1).otherwise(0).alias("change")),
                )
            ).alias("step"),
        )
        .groupBy("day", F.col("step.status").alias("order_status"))
        .agg(F.sum("step.change").alias("change"))
    )
    by_day = Window.partitionBy("order_status").orderBy("day")
    standing = changes.select(
        "day",
        "order_status",
        F.sum("change").over(by_day).alias("n_orders"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("until"),
        F.max("day").over(Window.partitionBy()).alias("last_day"),
    )
    days = F.explode(F.sequence("day", F.coalesce("until", "last_day")))
    return standing.where("n_orders > 0").select(days.alias("day"), "order_status", "n_orders")


ORDER_STATUS_BACKLOG_SQL = """
WITH days AS (
  SELECT unnest(generate_series(min(loaded_at)::DATE, max(loaded_at)::DATE, INTERVAL 1 DAY))::DATE AS day
  FROM shop_orders),
periods AS (
  SELECT DISTINCT order_id, loaded_at, upper(trim(order_status, ' ')) AS order_status FROM shop_orders),
bounded AS (SELECT *, lead(loaded_at) OVER (PARTITION BY order_id ORDER BY loaded_at) AS until FROM periods)
SELECT day, order_status, count(*) AS n_orders
FROM days JOIN bounded ON loaded_at < day + INTERVAL 1 DAY AND (until IS NULL OR until >= day + INTERVAL 1 DAY)
GROUP BY 1, 2
""".strip()


def customer_monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who order again in the months after.

    A customer's months come from order dates; the first one is the cohort.  The log is reduced to
    one row per customer and month before anything else.
    """
    month = F.trunc(F.to_date("order_date"), "month")
    active = load(spark, data_dir, ORDER_LOG).where("customer_id IS NOT NULL").select("customer_id", month.alias("month")).distinct()
    cohorts = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort").cast("int")
    counts = cohorts.groupBy("cohort", since.alias("months_since")).agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("customers") / F.col("cohort_size"))


CUSTOMER_MONTHLY_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
  FROM shop_orders WHERE customer_id IS NOT NULL),
first AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort, date_diff('month', cohort, month)::INTEGER AS months_since, count(*) AS customers,
       any_value(cohort_size) AS cohort_size, count(*) / any_value(cohort_size) AS share
FROM active JOIN first USING (customer_id) JOIN sizes USING (cohort) GROUP BY 1, 2
""".strip()
