"""How many intervals are open at once, by sweeping over their starts and ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_peaks(intervals: DataFrame) -> DataFrame:
    """The greatest number of ``intervals`` (opens, closes) open at one moment of each day: day, peak.

    An interval is open from ``opens`` on and no longer at ``closes``; one without both times, or that
    closes before it opens, never is.  Days on which none is open are left out.

    Openings and closings of a moment are summed first.  The running total is taken over the hours'
    totals and then within each hour, so a busy day is spread over many tasks.
    """
    moments = (
        intervals.where("opens < closes")
        .select(F.inline(F.expr("array(struct(opens AS at, 1 AS change), struct(closes AS at, -1 AS change))")))
        .groupBy("at")
        .agg(F.sum("change").alias("change"))
        .withColumn("hour", F.struct(F.to_date("at").alias("day"), F.hour("at").alias("hour")))
    )
    in_hour = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hours = (
        moments.withColumn("open", F.sum("change").over(in_hour))
        .groupBy("hour")
        .agg(F.max("open").alias("most"), F.sum("change").alias("change"), F.min("at").alias("first"))
    )
    in_order = Window.orderBy("hour")  # one row per hour of the calendar
    swept = hours.select(
        "hour.day",
        "most",
        "first",
        F.coalesce(F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
        F.lead("hour").over(in_order)["day"].alias("next_day"),
    )
    # what was open before the first change still is when the day begins, unless the change is at midnight
    at_start = F.when(F.col("first") > F.col("day").cast("timestamp_ntz"), F.col("before")).otherwise(0)
    changing = swept.select("day", F.greatest(at_start, F.col("before") + F.col("most")).alias("open"))
    quiet = swept.where("datediff(next_day, day) > 1").select(
        F.explode(F.expr("sequence(date_add(day, 1), date_sub(next_day, 1))")).alias("day"), F.col("after").alias("open")
    )
    return changing.union(quiet).groupBy("day").agg(F.max("open").alias("peak")).where("peak > 0")
