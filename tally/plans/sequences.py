"""Integer sequence requests (``seq_bounds``): one list per request row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.functions import checked_sequence, sequence_is_valid
from tally.plans.tables import SEQUENCE_REQUESTS, load


def sequence_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: the list lo, lo+step, ... up to hi inclusive, and whether the request is valid.

    Invalid requests (zero step with lo != hi, or a step pointing away from hi) give a NULL list
    and ``valid`` false instead of failing the job; a NULL bound gives NULL for both.
    """
    df = load(spark, data_dir, SEQUENCE_REQUESTS)
    return df.select(
        "range_id",
        checked_sequence("lo", "hi", "step").alias("numbers"),
        sequence_is_valid("lo", "hi", "step").alias("valid"),
    )


SEQUENCE_LISTS_SQL = """
SELECT range_id,
       CASE WHEN lo IS NULL OR hi IS NULL OR step IS NULL THEN NULL
            WHEN lo = hi THEN [lo]
            WHEN sign(hi - lo) = sign(step) THEN generate_series(lo, hi, step)
       END AS numbers,
       CASE WHEN lo IS NULL OR hi IS NULL OR step IS NULL THEN NULL
            WHEN lo = hi THEN true
            ELSE sign(hi - lo) = sign(step) END AS valid
FROM seq_bounds
""".strip()
