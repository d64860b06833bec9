"""Type inference for headerless delimited files with a known field count.

Spark's own CSV inference takes the number of columns from the first line of the file, so a
short or long first line changes the table's shape.  Here the field count is fixed by the
caller, every field is read as text, and the column types are decided by one distributed
aggregation over all values:

* ``int`` if every non-empty value is a base-10 integer within 32 bits,
* ``bigint`` if every one is within 64 bits,
* ``timestamp`` if every one is a time in ``timestamp_format`` (read in the session time zone),
* ``string`` otherwise, and for a column with no values at all.

Zero-padded digits count as integers, as in Spark's inference.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.numbers import SIGNED_DIGITS
from tally.sources.files import read_csv_declared

DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.S"


# Pattern letters of purely numeric date-time fields.
_NUMERIC_FIELDS = set("yMdHhmsS")


def timestamp_shape(timestamp_format: str) -> str | None:
    """A regular expression every text in ``timestamp_format`` must match, if one is cheap to state.

    Only formats made of numeric fields (year, month, day, hour, minute, second, fraction) and
    literal separators get one: each field becomes a run of digits.  Checking the shape first
    spares the date-time parser the (slow) failures on text that cannot be a timestamp.
    """
    if "'" in timestamp_format:
        return None
    parts = []
    for run in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]", timestamp_format):
        text = run.group(0)
        letter = text[0]
        if not letter.isalpha():
            parts.append(re.escape(text))
        elif letter not in _NUMERIC_FIELDS or (letter == "M" and len(text) >= 3):
            return None  # text fields such as month names: no cheap shape
        else:
            # A year beyond four digits is written with a sign.
            parts.append(r"[+-]?[0-9]+" if letter == "y" else r"[0-9]+")
    return "^" + "".join(parts) + r"\z"


def _all(pred):
    # bool_and over no rows is NULL; coalesce so an empty column never "passes" a test.
    return F.coalesce(F.bool_and(pred), F.lit(False))


def _shaped(v, shape: str | None):
    return v.rlike(shape) if shape else F.lit(True)


def infer_text_types(
    df: DataFrame, columns: list[str], timestamp_format: str = DEFAULT_TIMESTAMP_FORMAT
) -> dict[str, str]:
    """Decide a Spark type for each text column of ``df`` in a single pass over the data."""
    ts_fmt = F.lit(timestamp_format)
    shape = timestamp_shape(timestamp_format)
    measures = []
    for c in columns:
        v = F.col(c)
        digits = v.rlike(SIGNED_DIGITS)
        measures += [
            F.count(v).alias(f"{c}__n"),
            _all(v.isNull() | (digits & v.try_cast("int").isNotNull())).alias(f"{c}__int"),
            _all(v.isNull() | (digits & v.try_cast("bigint").isNotNull())).alias(f"{c}__long"),
            _all(v.isNull() | (_shaped(v, shape) & F.try_to_timestamp(v, ts_fmt).isNotNull())).alias(f"{c}__ts"),
        ]
    # One row of booleans: bounded by the column count, whatever the data size.
    flags = df.agg(*measures).first()
    types = {}
    for c in columns:
        if flags[f"{c}__n"] == 0:
            types[c] = "string"
        elif flags[f"{c}__int"]:
            types[c] = "int"
        elif flags[f"{c}__long"]:
            types[c] = "bigint"
        elif flags[f"{c}__ts"]:
            types[c] = "timestamp"
        else:
            types[c] = "string"
    return types


def apply_text_types(
    df: DataFrame, types: dict[str, str], timestamp_format: str = DEFAULT_TIMESTAMP_FORMAT
) -> DataFrame:
    """Convert text columns to the inferred types (other columns pass through)."""
    out = []
    for c in df.columns:
        t = types.get(c)
        if t is None or t == "string":
            out.append(F.col(c))
        elif t == "timestamp":
            out.append(F.try_to_timestamp(F.col(c), F.lit(timestamp_format)).alias(c))
        else:
            out.append(F.col(c).try_cast(t).alias(c))
    return df.select(*out)


def read_csv_headerless_inferred(
    spark: SparkSession,
    path: str,
    n_fields: int,
    timestamp_format: str = DEFAULT_TIMESTAMP_FORMAT,
) -> DataFrame:
    """Headerless CSV as columns ``_c0 .. _c{n-1}`` with types inferred from all values.

    Blank lines give no row, a quoted field may hold the delimiter, missing trailing fields are
    NULL and fields past ``n_fields`` are dropped.
    """
    names = [f"_c{i}" for i in range(n_fields)]
    raw = read_csv_declared(spark, path, ", ".join(f"{n} string" for n in names))
    types = infer_text_types(raw, names, timestamp_format)
    return apply_text_types(raw, types, timestamp_format)
