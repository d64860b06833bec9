"""Jobs over stored vectors (``embeddings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators.neighbours import nearest_neighbours
from tally.plans.tables import load


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar others of every vector, for 'more like this' suggestions."""
    return nearest_neighbours(load(spark, data_dir, "embeddings").select("vec_id", "embedding"))
