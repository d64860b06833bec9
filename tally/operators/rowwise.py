"""Caller-supplied Python per record: a mapping with a declared output, and a per-row sink.

These are the only operators that run user Python on every row.  ``map_records`` moves rows in
Arrow batches (``mapInArrow``) so the cost is the caller's function, not serialisation; a mapping
that Spark expressions can state should be written as a ``select`` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def map_records(
    df: DataFrame,
    fn: Callable[[dict[str, Any]], Any],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``fn`` to every record exactly once; one record in, one record out.

    ``fn`` receives the record as a dict of column values and returns a tuple (by position) or a
    dict (by name) matching the declared output ``schema`` (DDL or ``StructType``).
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = schema if isinstance(schema, StructType) else _parse_schema(df, schema)
    names = out_schema.names

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        arrow_schema = to_arrow_schema(out_schema)
        for batch in batches:
            produced = []
            for record in batch.to_pylist():
                out = fn(record)
                produced.append(out if isinstance(out, dict) else dict(zip(names, out, strict=True)))
            yield pa.RecordBatch.from_pylist(produced, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def _parse_schema(df: DataFrame, ddl: str) -> StructType:
    return df.sparkSession.createDataFrame([], ddl).schema


def foreach_row(df: DataFrame, callback: Callable[[Any], None]) -> None:
    """Run ``callback(row)`` once per row on the executors, in no particular order."""
    df.foreach(callback)


def audit_rows(df: DataFrame, value_col: str) -> tuple[int, int]:
    """Visit every row with a side effect that feeds two shared counters; return what they saw.

    The counters are accumulators updated inside an action, so Spark applies each task's
    updates once even when a task is retried or speculatively re-run: the result equals the
    table's own row count and sum.
    """
    sc = df.sparkSession.sparkContext
    rows = sc.accumulator(0)
    total = sc.accumulator(0)

    def visit(row) -> None:
        rows.add(1)
        value = row[0]
        if value is not None:
            total.add(int(value))

    foreach_row(df.select(value_col), visit)
    return rows.value, total.value


def audit_table(df: DataFrame, value_col: str) -> DataFrame:
    """``audit_rows`` as a one-row table: ``n_rows`` and ``key_sum`` (decimal(38,0))."""
    n, s = audit_rows(df, value_col)
    return df.sparkSession.createDataFrame(
        [(n, Decimal(s))], "n_rows bigint, key_sum decimal(38,0)"
    )
