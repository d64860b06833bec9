"""String expressions: cleaned codes, labels, literal splitting and concatenation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(c: Column | str) -> Column:
    """A code with surrounding spaces removed and letters upper-cased; NULL stays NULL.

    Used where spelling variants (' qa', 'QA ') of one status or state code must meet.
    """
    return F.upper(F.trim(_col(c)))


def split_literal(c: Column | str, separator: str) -> Column:
    """Split on every occurrence of ``separator`` taken literally, keeping empty fields.

    ``F.split`` takes a regular expression, so the separator is escaped; the limit of -1 keeps
    leading and trailing empty fields, as Python's ``str.split`` does.
    """
    return F.split(_col(c), re.escape(separator), -1)


def format_label(template: str, *cols: Column | str) -> Column:
    """Put values into a printf-style template; a NULL value is written as 'null'."""
    return F.format_string(template, *[_col(c) for c in cols])


def concat_strict(*cols: Column | str) -> Column:
    """Join strings with no separator; NULL if any input is NULL."""
    return F.concat(*[_col(c) for c in cols])
