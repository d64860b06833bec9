"""The row before or after each row of a key, in order, without sending a whole key to one task.

A window over a key alone puts all of its rows on one task.  Here rows are windowed by key and
period, and only the rows at a period's edge look further: a second window, over one such row per
key and period, finds the nearest row of the neighbouring period.  Where ``keys_fit_tasks`` has
found that no key is that large, ``whole_keys`` takes the window over the key alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one key that a task can always take beside its others.
SMALL_KEY = 10_000


def keys_fit_tasks(df: DataFrame, key: str) -> bool:
    """Whether ``df`` can be partitioned by ``key`` without one key filling half a task's share or more.

    Rows are counted per hash range, eight to a shuffle partition: few counts however many keys
    there are, and no key has more rows than its range.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = df.groupBy(F.pmod(F.hash(key), F.lit(8 * tasks))).agg(F.count("*").alias("n"))
    most, total = ranges.agg(F.max("n"), F.sum("n")).first()
    return (most or 0) <= max(SMALL_KEY, (total or 0) / tasks / 2)


def with_previous(
    df: DataFrame, key: str, order: str, carry: Sequence[str] = (), period: Column | None = None, whole_keys: bool = False
) -> DataFrame:
    """``df``'s ``key``, ``order`` and ``carry`` columns with the previous row of the same key.

    Adds ``previous_<order>`` and ``previous_<c>`` for each carried column, NULL on a key's first
    row and on rows with a NULL key.  Rows tied on (key, order) are taken in the order of the
    carried columns.  ``period`` must rise with ``order`` and cut a long history into parts that a
    task can sort; by default it is the day of ``order``.  With ``whole_keys`` histories are not cut.
    """
    return _with_neighbour(df, key, order, carry, period, whole_keys, "previous", F.lag, F.max)


def with_next(
    df: DataFrame, key: str, order: str, carry: Sequence[str] = (), period: Column | None = None, whole_keys: bool = False
) -> DataFrame:
    """Like ``with_previous``, with the row that follows: adds ``next_<order>`` and ``next_<c>``."""
    return _with_neighbour(df, key, order, carry, period, whole_keys, "next", F.lead, F.min)


def _with_neighbour(
    df: DataFrame,
    key: str,
    order: str,
    carry: Sequence[str],
    period: Column | None,
    whole_keys: bool,
    name: str,
    look: Callable[..., Column],
    edge: Callable[..., Column],
) -> DataFrame:
    """``look`` finds the neighbour in a sorted window, and ``edge`` the row of a period next to it."""
    cells = [order, *carry]
    row = F.struct(*cells)
    if whole_keys:
        found = df.select(key, *cells, look(row).over(Window.partitionBy(key).orderBy(*cells)).alias("__near"))
        # Rows without a place in the order have neighbours among themselves only.
        neighbour = F.when(F.col(order).isNotNull() | F.col("__near")[order].isNull(), F.col("__near"))
    else:
        rows = df.select(key, *cells, (F.to_date(order) if period is None else period).alias("__period"))
        within = Window.partitionBy(key, "__period").orderBy(*cells)
        whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        near = rows.withColumn("__near", look(row).over(within)).withColumn("__edge", edge(row).over(whole))
        # A row at the edge has no neighbour in its period and shows the other edge to the next period.
        inside = F.col("__near").isNotNull()
        found = near.select(key, *cells, "__period", inside.alias("__inside"), F.coalesce("__near", "__edge").alias("__seen"))
        across = Window.partitionBy(key, F.when(F.col("__inside"), F.struct("__period"))).orderBy("__period")
        beyond = F.when(F.col("__period").isNotNull(), look("__seen").over(across))
        neighbour = F.when(F.col("__inside"), F.col("__seen")).otherwise(beyond)
    return found.withColumn("__near", F.when(F.col(key).isNotNull(), neighbour)).select(
        key, *cells, *[F.col("__near")[c].alias(f"{name}_{c}") for c in cells]
    )
