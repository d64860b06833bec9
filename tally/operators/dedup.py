"""Current state, exact repeats and repeated keys of a change log.

These are the operators of a change log: a record may arrive several times (exact repeats) or
arrive again with new content (a newer version).  Each is a grouped aggregation that combines
map-side, so neither a hot key nor a storm of copies of one record lands on a single task.
The repeat report compares whole rows only for the few keys that repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.workspace import ensure_checkpoint_dir


def latest_per_key(
    df: DataFrame,
    key: str,
    version_col: str,
    versions_name: str | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version_col``, columns as in ``df``.

    With ``versions_name`` an ``int`` column counts the distinct versions seen for the key.

    The latest row is ``max`` over a struct that leads with the version (ties broken by the
    other columns, so the pick is deterministic), and the version count a distinct count.  Both
    combine map-side before any shuffle: copies of a row collapse in the first partial
    aggregate, which shuffles on (key, version), and a key with many versions collapses to one
    row per task before the shuffle on the key.  A key or a group of copies holding a large
    share of the rows therefore never reaches one task whole.  Spark cannot keep a struct with
    text fields in a hash-aggregation buffer, so these aggregates are sort-based.
    """
    others = [c for c in df.columns if c not in (key, version_col)]
    latest = F.max(F.struct(F.col(version_col), *[F.col(c) for c in others])).alias("__latest")
    aggs = [latest]
    if versions_name:
        aggs.append(F.count_distinct(version_col).cast("int").alias(versions_name))
    grouped = df.groupBy(key).agg(*aggs)
    cols = [F.col(key) if c == key else F.col(f"__latest.{c}").alias(c) for c in df.columns]
    if versions_name:
        cols.append(F.col(versions_name))
    return grouped.select(*cols)


def distinct_with_copies(df: DataFrame, copies_name: str = "copies") -> DataFrame:
    """One row per distinct full row (NULLs equal to NULLs) with how often it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_name))


def repeated_keys(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Keys that occur on more than one row: ``copies`` and whether all their rows are equal.

    ``identical`` compares every column (or ``columns``) with NULL equal to NULL: a key's rows
    are identical when they form a single distinct row.

    Repeated keys are usually few, so whole rows are compared only for them:

    1. Rows are counted per key (a partial aggregate that shuffles keys only).
    2. The repeated keys are checkpointed and counted, then broadcast when they fit the
       session's broadcast threshold; otherwise they are matched by a shuffled semi join.
    3. The distinct whole rows are counted for those keys' rows alone.
    """
    from tally.operators.validation import broadcast_key_limit

    spark = df.sparkSession
    cols = [c for c in (columns or df.columns) if c != key]
    ensure_checkpoint_dir(spark)
    repeated = (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1).checkpoint(eager=True)
    )
    keys = repeated.select(F.col(key).alias("__key"))
    if repeated.count() <= broadcast_key_limit(spark):
        keys = F.broadcast(keys)
    # Null-safe matching: a NULL key that repeats is reported like any other.
    variants = (
        df.join(keys, df[key].eqNullSafe(keys["__key"]), "left_semi")
        .groupBy(F.col(key).alias("__key"))
        .agg(F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias("__variants"))
    )
    return repeated.join(variants, repeated[key].eqNullSafe(variants["__key"])).select(
        repeated[key], "copies", (F.col("__variants") == 1).alias("identical")
    )
