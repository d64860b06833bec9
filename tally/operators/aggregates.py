"""Grouped and global aggregation helpers.

Every helper issues a single ``agg`` so that Spark plans one partial (map-side) aggregate, one
shuffle on the grouping keys and one final aggregate.  Partial aggregation is what keeps a hot
key (one customer holding a tenth of the rows) from landing on a single task: each map task
sends one partial row per key, not its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Functions a column-to-function spec may name, as Spark aggregate builders.
SPEC_FUNCTIONS = {
    "sum": F.sum,
    "avg": F.avg,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
}


def group_count(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows per key combination in a column named ``count``; NULL keys form their own group."""
    return df.groupBy(*keys).count()


def group_measures(df: DataFrame, keys: Sequence[str | Column], measures: Mapping[str, Column]) -> DataFrame:
    """Named measures per key combination; ``measures`` maps output names to aggregates.

    Aliases are applied outside the aggregate, so the output names are exactly the map's keys.
    """
    return df.groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])


def agg_by_spec(df: DataFrame, keys: Sequence[str], spec: Mapping[str, str]) -> DataFrame:
    """Measures given as ``{column: function}``, emitted in the spec's order as ``<fn>_<column>``.

    Spark's own dict form of ``agg`` may reorder the measures and names them ``fn(column)``;
    this keeps the caller's order and gives stable names.
    """
    cols = []
    for column, fn in spec.items():
        builder = SPEC_FUNCTIONS.get(fn.lower())
        if builder is None:
            raise ValueError(f"unsupported aggregate {fn!r}; use one of {sorted(SPEC_FUNCTIONS)}")
        cols.append(builder(F.col(column)).alias(f"{fn.lower()}_{column}"))
    return df.groupBy(*keys).agg(*cols)


def generated_sums(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sums per key under Spark's generated names, ``sum(<column>)``."""
    return df.groupBy(*keys).agg(*[F.sum(c) for c in columns])


def rename_by_map(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns old-to-new, including generated names like ``sum(marks)``.

    Entries whose old name is absent are ignored.
    """
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def count_where(predicate: Column) -> Column:
    """Rows where the predicate is true; 0 when none."""
    return F.count_if(predicate)


def sum_where(predicate: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where the predicate is true; NULL, not 0, when none match."""
    return F.sum(F.when(predicate, value))
