"""Array and struct expressions: checked integer sequences, array and struct cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sequence_is_valid(lo: Column | str, hi: Column | str, step: Column | str) -> Column:
    """NULL if a bound is NULL; true if ``lo..hi`` by ``step`` reaches ``hi``'s side; else false.

    ``lo == hi`` is valid with any step.  A zero step, or one pointing away from ``hi``, is not.
    """
    lo, hi, step = _col(lo), _col(hi), _col(step)
    return (
        F.when(lo.isNull() | hi.isNull() | step.isNull(), F.lit(None).cast("boolean"))
        .when(lo == hi, F.lit(True))
        .otherwise(F.signum(hi - lo) == F.signum(step))
    )


def checked_sequence(lo: Column | str, hi: Column | str, step: Column | str) -> Column:
    """The list ``[lo, lo+step, ...]`` up to and including ``hi`` when reached.

    Where ``sequence_is_valid`` is not true the result is NULL instead of a failed job:
    Spark's ``sequence`` raises on a zero step or a step pointing away from the stop, and CASE
    only evaluates it on valid rows.
    """
    lo, hi, step = _col(lo), _col(hi), _col(step)
    valid = sequence_is_valid(lo, hi, step)
    return (
        F.when(valid & (lo == hi), F.array(lo))
        .when(valid, F.sequence(lo, hi, step))
    )


def array_cell(*cols: Column | str) -> Column:
    """Hold several same-typed values in one array cell; NULL values stay NULL elements."""
    return F.array(*[_col(c) for c in cols])


def struct_cell(fields: dict[str, Column | str], schema: StructType | str | None = None) -> Column:
    """Nest columns under one struct; ``fields`` maps field names to columns, in order.

    With ``schema`` (DDL or ``StructType``) the struct is cast to that declared type.
    """
    s = F.struct(*[_col(c).alias(name) for name, c in fields.items()])
    return s.cast(schema) if schema is not None else s
