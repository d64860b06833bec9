"""Distinct counts over any range of dates, from one small summary per date.

A summary is a mergeable HLL sketch of at most some 16 KB, however many rows its date has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_of(day: Column | str) -> Column:
    """The first day of a date's month."""
    return F.trunc(day, "month")


def summarise_days(rows: DataFrame, moment: str, item: str, lg_config_k: int = 14) -> DataFrame:
    """One row per date of ``moment`` with a summary of its distinct non-NULL ``item`` values: day, summary.

    Summaries of later rows may be appended to a stored table, also for dates that it has already.
    """
    kept = rows.where(F.col(item).isNotNull() & F.col(moment).isNotNull())
    return kept.groupBy(F.to_date(moment).alias("day")).agg(F.hll_sketch_agg(item, lg_config_k).alias("summary"))


def distinct_in_ranges(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct items in each range of dates, from the summaries alone.

    ``days`` comes from ``summarise_days``; ``ranges`` has first_day and last_day, both included.  Returns
    first_day, last_day and items_est, which is 0 for a range without items.  The relative standard error is
    about 0.8%, whatever the length of a range.

    The summaries of whole months are merged once, so a range reads one summary per month and the single
    days at its ends.
    """
    merge = F.hll_union_agg("summary").alias("summary")
    months = days.groupBy(month_of("day").alias("piece_start"), F.last_day("day").alias("piece_end")).agg(merge)
    single = days.select(F.col("day").alias("piece_start"), F.col("day").alias("piece_end"), "summary")

    def piece(day):
        whole_month = (month_of(day) >= F.col("first_day")) & (F.last_day(day) <= F.col("last_day"))
        first = F.when(whole_month, month_of(day)).otherwise(day)
        last = F.when(whole_month, F.last_day(day)).otherwise(day)
        return F.struct(first.alias("piece_start"), last.alias("piece_end"))

    wanted = ranges.select("first_day", "last_day").distinct()
    all_days = F.when(F.col("first_day") <= F.col("last_day"), F.sequence("first_day", "last_day"))
    pieces = wanted.select("first_day", "last_day", F.inline(F.array_distinct(F.transform(all_days, piece))))
    found = (
        pieces.join(months.unionByName(single), ["piece_start", "piece_end"])
        .groupBy("first_day", "last_day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("summary")).alias("items_est"))
    )
    return wanted.join(found, ["first_day", "last_day"], "left").fillna(0, ["items_est"])
