"""What users do in the shop's site over time (``events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.tables import load

FUNNEL_STEPS = ("view", "click", "purchase")


def funnel(events: DataFrame, steps: tuple[str, str, str] = FUNNEL_STEPS) -> DataFrame:
    """How many users of ``events`` (ts, user_id, event_type) take three steps in order within a day.

    Each event of the first type begins a funnel.  The second must come later and the third later still,
    both at most 24 hours after the first.  Returns a row per calendar day of a first step and per step:
    day, step, event_type, users and their share of the day's users.

    A user's events are read in pieces of a day, each with the later steps of the day after it, so a user
    with a long or busy history is no single task's work.
    """
    first, second, third = steps
    moments = (
        events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*steps))
        .groupBy("user_id", "ts")
        .agg(*(F.max(F.col("event_type") == step).alias(name) for step, name in zip(steps, "abc", strict=True)))
        .withColumn("day", F.to_date("ts"))
    )
    ahead = moments.where("b OR c").selectExpr("user_id", "ts", "false AS a", "b", "c", "date_sub(day, 1) AS day")
    later = Window.partitionBy("user_id", "day").orderBy("ts").rowsBetween(1, Window.unboundedFollowing)
    in_time = lambda ts: ts <= F.col("ts") + F.expr("INTERVAL 24 HOURS")
    reached = (
        moments.unionByName(ahead)
        .withColumn("third", F.min(F.when(F.col("c"), F.col("ts"))).over(later))
        .withColumn("next", F.min(F.when(F.col("b"), F.struct("ts", "third"))).over(later))
        .where("a")
        .withColumn("reached", F.when(in_time(F.col("next.third")), 3).when(in_time(F.col("next.ts")), 2).otherwise(1))
        .groupBy("day", "user_id")
        .agg(F.max("reached").alias("reached"))
        .groupBy("day")
        .agg(*(F.count_if(F.col("reached") >= step).alias(f"n{step}") for step in (1, 2, 3)))
    )
    rows = F.array(*(F.struct(F.lit(i).alias("step"), F.lit(s).alias("event_type"), F.col(f"n{i}").alias("users")) for i, s in enumerate(steps, 1)))
    return reached.select("day", "n1", F.inline(rows)).select(
        "day", "step", "event_type", "users", (F.col("users") / F.col("n1")).alias("share")
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who go from viewing to clicking to purchasing within a day, per day on which they began."""
    return funnel(load(spark, data_dir, "events"))
