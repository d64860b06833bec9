"""Event times for watermarks, which need a column of type timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(moment: str) -> Column:
    """A ``timestamp_ntz`` column as a point in time, read as UTC whatever the session's time zone.

    A plain cast reads it in the session's zone, where the clock change would stretch or shrink gaps.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col(moment)))
