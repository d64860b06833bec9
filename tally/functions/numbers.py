"""Number parsing and arithmetic as JVM-side column expressions.

Two families, kept apart on purpose:

* lenient - text that is not a number becomes NULL (``lenient_number``), as for free-text
  bonus fields and arithmetic mixing text and numbers;
* strict  - integers must be written exactly, and overflow is an error (``strict_long``,
  ``checked_add``, ``checked_multiply``) whatever the session's ANSI setting.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z (the very end of the text): Java's $ would also accept a trailing line break.
# A decimal number with optional sign, fraction and exponent: '1.5', '4', '1e2', '+3', '-.5'.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# An optionally signed run of ASCII digits; leading zeros allowed.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_number(c: Column | str) -> Column:
    """The double value of text holding a decimal number (after trimming spaces), else NULL.

    Unlike ``try_cast(... as double)`` this refuses Java-isms such as '1d', 'NaN' and
    'Infinity', so the accepted forms do not depend on the JVM's number parser.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def is_non_numeric(c: Column | str) -> Column:
    """True for non-NULL text that ``lenient_number`` would turn into NULL."""
    col = _col(c)
    return col.isNotNull() & lenient_number(col).isNull()


def strict_long(c: Column | str) -> Column:
    """The 64-bit value of text written as signed digits, else NULL (no spaces, no fractions)."""
    text = _col(c).cast("string")
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def _raise_on_overflow(result: Column, *operands: Column) -> Column:
    # try_* functions give NULL on overflow; NULL with every operand present means overflow.
    present = operands[0].isNotNull()
    for o in operands[1:]:
        present = present & o.isNotNull()
    return F.when(present & result.isNull(), F.raise_error(F.lit("integer overflow"))).otherwise(
        result
    )


def checked_add(a: Column | str, b: Column | str | int) -> Column:
    """``a + b`` that fails on overflow instead of wrapping, in any ANSI mode."""
    left = _col(a)
    right = F.lit(b) if isinstance(b, int) else _col(b)
    return _raise_on_overflow(F.try_add(left, right), left, right)


def checked_multiply(a: Column | str, b: Column | str | int) -> Column:
    """``a * b`` that fails on overflow instead of wrapping, in any ANSI mode."""
    left = _col(a)
    right = F.lit(b) if isinstance(b, int) else _col(b)
    return _raise_on_overflow(F.try_multiply(left, right), left, right)


def lenient_add(a: Column | str, b: Column | str | float) -> Column:
    """``a + b`` where either side may be text; non-numeric text makes the result NULL."""
    right = F.lit(float(b)) if isinstance(b, (int, float)) else lenient_number(b)
    return lenient_number(a) + right


def lenient_multiply(a: Column | str, b: Column | str | float) -> Column:
    """``a * b`` where either side may be text; non-numeric text makes the result NULL."""
    right = F.lit(float(b)) if isinstance(b, (int, float)) else lenient_number(b)
    return lenient_number(a) * right


def exact_sum(c: Column | str) -> Column:
    """Sum of an integer column as decimal(38,0), exact well beyond 64 bits; NULL over no rows."""
    return F.sum(_col(c).cast("decimal(38,0)"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in (fractional) seconds, for timestamp or timestamp_ntz columns."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(1_000_000.0)
