"""Referential checks between a fact table and its master table."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.workspace import ensure_checkpoint_dir

# Bytes one broadcast key costs in a hash relation, to turn the session's broadcast threshold
# (in bytes) into a number of keys.
BROADCAST_BYTES_PER_KEY = 64


def broadcast_key_limit(spark: SparkSession) -> int:
    """How many keys may be broadcast under ``spark.sql.autoBroadcastJoinThreshold`` (0 if off).

    The setting is a byte size, optionally with a unit (``10485760``, ``10m``, ``10MB``);
    a negative value switches broadcasting off.
    """
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    match = re.fullmatch(r"(-?\d+)\s*([kmgt]?)b?", text)
    if not match:
        return 10485760 // BROADCAST_BYTES_PER_KEY
    size = int(match.group(1)) * 1024 ** " kmgt".index(match.group(2) or " ")
    return max(size, 0) // BROADCAST_BYTES_PER_KEY


def orphan_keys(
    facts: DataFrame,
    master: DataFrame,
    key: str,
    measures: Mapping[str, Column],
    master_key: str | None = None,
) -> DataFrame:
    """Per non-NULL fact key absent from the master table: ``key`` and the given measures.

    1. The missing keys are found from distinct keys only: the facts' keys (a partial
       aggregate, so a hot key is one row per task) anti-joined with the master's.  Both join
       sides are one row per key.
    2. That set is checkpointed to the shared folder and counted.  When it fits the session's
       broadcast threshold it is broadcast and the facts are filtered map-side, with no shuffle
       of fact rows; otherwise the filter is a shuffled semi join.
    3. Only the facts of missing keys are aggregated.

    Missing keys are usually rare, so the facts are scanned twice but not shuffled whole.
    """
    spark = facts.sparkSession
    present = facts.where(F.col(key).isNotNull()).select(key).distinct()
    known = master.select(F.col(master_key or key).alias(key)).where(F.col(key).isNotNull()).distinct()
    ensure_checkpoint_dir(spark)
    missing = present.join(known, on=key, how="left_anti").checkpoint(eager=True)
    if missing.count() <= broadcast_key_limit(spark):
        missing = F.broadcast(missing)
    return (
        facts.join(missing, on=key, how="left_semi")
        .groupBy(key)
        .agg(*[m.alias(n) for n, m in measures.items()])
    )
