"""Describe a table as a table: one row per column with its type and counts.

All counts come from one aggregation over the data (``count(*)`` and ``count(column)`` for
every column, plus any extra per-column measures), producing a single wide row; ``inline``
then turns that row into one row per column.  Nothing but that single row reaches the driver's
plan: names and types are literals taken from the schema.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_profile(
    df: DataFrame,
    with_nulls: bool = True,
    with_row_count: bool = True,
    extra: Mapping[str, Callable[[str], Column | None]] | None = None,
) -> DataFrame:
    """One row per column in table order.

    Columns: ``col_pos`` (1-based), ``column_name``, ``data_type`` (Spark's simple type name),
    ``n_columns``, then ``n_rows`` and ``n_nulls`` when asked, then one column per ``extra``
    entry: ``extra[name](column)`` gives an aggregate for that column or None for NULL.
    """
    extra = dict(extra or {})
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f"`{f.name}`")).alias(f"__nn{i}"))
        for name, make in extra.items():
            m = make(f.name)
            aggs.append((m if m is not None else F.lit(None).cast("bigint")).alias(f"__x{i}_{name}"))
    wide = df.agg(*aggs)

    entries = []
    for i, f in enumerate(fields):
        parts = [
            F.lit(i + 1).alias("col_pos"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(len(fields)).alias("n_columns"),
        ]
        if with_row_count:
            parts.append(F.col("__rows").alias("n_rows"))
        if with_nulls:
            parts.append((F.col("__rows") - F.col(f"__nn{i}")).alias("n_nulls"))
        for name in extra:
            parts.append(F.col(f"__x{i}_{name}").cast("bigint").alias(name))
        entries.append(F.struct(*parts))
    return wide.select(F.inline(F.array(*entries)))
