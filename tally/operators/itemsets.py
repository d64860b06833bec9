"""Frequent item sets: which items turn up together in many baskets, for sets of any size."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.validation import broadcast_key_limit
from tally.workspace import ensure_checkpoint_dir


def _sent_if_small(table: DataFrame, n_keys: int) -> DataFrame:
    """``table``, to be broadcast if its keys fit the session's threshold."""
    return F.broadcast(table) if n_keys <= broadcast_key_limit(table.sparkSession) else table


def _with_one_more(baskets: DataFrame) -> DataFrame:
    """Each set in ``items`` with each item of ``rest``, and what the basket holds before that item."""
    one_more = baskets.select("items", "rest", "n", F.posexplode("rest").alias("before", "item")).where("before > 0")
    return one_more.select(F.concat("items", F.array("item")).alias("items"), F.expr("slice(rest, 1, before)").alias("rest"), "n")


def _still_growing(grown: DataFrame, joining: DataFrame) -> DataFrame:
    """What may join each frequent set, as one row for baskets that are alike in it.

    A set takes one item and needs another before it, so baskets with fewer than two are done and leave
    before each shuffle.  Set and rest are grouped as one value, or a shuffled join would leave all baskets
    of a common set on one task.
    """
    several = F.size("rest") > 1
    left = grown.where(several).join(joining, "items").withColumn("rest", F.array_intersect("rest", "joining")).where(several)
    return left.groupBy(F.struct("items", "rest").alias("alike")).agg(F.sum("n").alias("n")).select("alike.*", "n")


def frequent_itemsets(
    entries: DataFrame, min_baskets: int = 10, min_share: float = 0.0, whole_baskets: bool = False
) -> DataFrame:
    """Sets of two or more items that many baskets of ``entries`` (basket, item) hold together.

    A set is frequent if at least ``min_baskets`` baskets and a share of ``min_share`` of all baskets hold
    all of its items.  NULLs are no items and no baskets, and repeated entries change nothing.  Returns
    items (sorted), n_items, n_baskets, share and lift: how many times as often as by chance.

    Items that are rare on their own cannot be in a frequent set and leave first.  The others are at most
    the average basket's size divided by ``min_share``, so one huge basket stays small.  Sets then grow from
    their rarest item on, by one item a pass.  A pass keeps, for each frequent set, what baskets hold before
    it and may still join it; baskets that are alike in that are counted as one row.

    ``whole_baskets`` partitions the entries by basket from the start, which spares later shuffles; it is for
    entries of which no basket fills a task (``keys_fit_tasks``).
    """
    ensure_checkpoint_dir(entries.sparkSession)
    pairs = entries.where("basket IS NOT NULL AND item IS NOT NULL").select("basket", "item")
    pairs = (pairs.repartition("basket") if whole_baskets else pairs).distinct().checkpoint()
    n_all = pairs.select("basket").distinct().count()
    least = max(min_baskets, math.ceil(round(n_all * min_share, 6)))
    single = pairs.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= least).orderBy(F.desc("n"))
    single = single.select("item", F.monotonically_increasing_id().alias("code"), (F.col("n") / n_all).alias("item_share")).checkpoint()
    codes = _sent_if_small(single.select("item", "code"), single.count())
    baskets = pairs.join(codes, "item").groupBy("basket").agg(F.array_sort(F.collect_list("code")).alias("rest"))
    baskets = baskets.where(F.size("rest") > 1).groupBy("rest").agg(F.count("*").alias("n")).checkpoint()
    grown = _with_one_more(baskets.withColumn("items", F.array().cast("array<bigint>")))
    found = []
    while True:
        joint = grown.select("items", "n", F.explode("rest").alias("item")).groupBy("items", "item").agg(F.sum("n").alias("n_baskets"))
        joint = joint.where(F.col("n_baskets") >= least).checkpoint()
        found.append(joint.select(F.concat("items", F.array("item")).alias("codes"), "n_baskets"))
        n_found = joint.count()
        if not n_found:
            break
        joining = _sent_if_small(joint.groupBy("items").agg(F.collect_list("item").alias("joining")), n_found)
        grown = _with_one_more(_still_growing(grown, joining).checkpoint())
    sets = reduce(DataFrame.unionByName, found).withColumn("code", F.explode("codes")).join(single, "code")
    sets = sets.groupBy("codes", "n_baskets").agg(F.array_sort(F.collect_list("item")).alias("items"), F.product("item_share").alias("chance"))
    share = F.col("n_baskets") / n_all
    return sets.select("items", F.size("items").alias("n_items"), "n_baskets", share.alias("share"), (share / F.col("chance")).alias("lift"))
