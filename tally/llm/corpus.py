"""What the corpus operators share: the stored tables and tables written between steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.plans.tables import load
from tally.workspace import fresh_dir

DOCUMENTS = "documents"
PAGES = "pages"

#: One word: a run of characters other than ASCII white space.  ``bytes.split()`` finds the same
#: words in UTF-8 text.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, DOCUMENTS)


def land(df: DataFrame, step: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the cluster's shared storage and read it back.

    Later steps then start from a finished table: lost executors cost no recomputation of what
    led to it, and every reader sees the same rows.
    """
    path = fresh_dir(df.sparkSession, step)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id occurs in ``kept``; a missing doc_id matches a missing one."""
    kept = kept.select(F.col("doc_id").alias("kept_doc_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_doc_id"]), "left_semi")
