"""Projections that keep every row (column picks, positional renames, flags, splitting text into
one row per field) and ordered limits (the first rows overall or per group)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.text import split_literal


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position; a list of the wrong length is an error."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def equality_flag(c: Column | str, value, name: str) -> Column:
    """``c = value`` as a boolean column (NULL where ``c`` is NULL); rows are not filtered."""
    col = F.col(c) if isinstance(c, str) else c
    return (col == F.lit(value)).alias(name)


def first_rows(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """At most ``n`` rows, as a table.

    With ``order_by`` these are the first ``n`` in that order, computed as a per-task top-n
    followed by a merge of the candidates (no full sort).  Without it, any ``n`` rows.
    """
    if n < 0:
        raise ValueError("n must be non-negative")
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def fields_per_row(
    lines: DataFrame,
    line_col: str = "value",
    separator: str = ",",
    chunk: int = 1 << 20,
) -> DataFrame:
    """One row per field of each line occurrence: ``line``, ``occurrence``, ``pos``, ``field``.

    Lines are split on the literal separator, empty fields kept.  Repeated copies of a line are
    numbered from 1.  Copies are identical, so the job counts them per distinct line (a partial
    aggregate that collapses a heavily repeated line map-side) and then regenerates the
    occurrences.  A line repeated more than ``chunk`` times is cut into ranges of ``chunk``
    occurrences that are spread over tasks before the rows are generated.
    """
    counted = lines.groupBy(F.col(line_col).alias("line")).agg(F.count(F.lit(1)).alias("n"))
    # Lines repeated at most ``chunk`` times regenerate their copies where they were counted.
    few = counted.where(F.col("n") <= chunk).select(
        "line", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("occurrence")
    )
    # Heavily repeated lines are cut into ranges that are spread over tasks first.  Both
    # branches read the same counted exchange, which Spark computes once and reuses.
    many = (
        counted.where(F.col("n") > chunk)
        .select(
            "line",
            "n",
            F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / chunk))).alias("part"),
        )
        .repartition("line", "part")
        .select(
            "line",
            F.explode(
                F.sequence(F.col("part") * chunk + 1, F.least(F.col("n"), (F.col("part") + 1) * chunk))
            ).alias("occurrence"),
        )
    )
    return few.unionByName(many).select(
        "line",
        F.col("occurrence").cast("int"),
        F.posexplode(split_literal("line", separator)).alias("pos", "field"),
    ).select("line", "occurrence", F.col("pos").cast("int"), "field")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered from 1 in ``rank_name``.

    Written as ``row_number() <= k`` over a window, which Spark plans with a partial group limit
    before the shuffle: each map task sends at most ``k`` rows per group, so a group holding a
    large share of the rows never reaches one task whole.  Ties must be broken by ``order_by``
    (end it with a unique column) for the pick to be deterministic.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.select("*", F.row_number().over(w).alias(rank_name)).where(F.col(rank_name) <= k)
