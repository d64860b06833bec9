"""From raw documents to packed training sequences, one stage after the other.

Each stage is a function of ``(spark, docs, data_dir)`` that works on what the stage before it kept
and returns a DataFrame.  ``run`` writes each stage's result to the cluster's shared folder, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.llm.corpus import documents, land
from tally.llm.exact_dedup import without_copies
from tally.llm.languages import with_known_language
from tally.llm.mixing import mixed_documents
from tally.llm.packing import pack_table
from tally.llm.simhash import without_near_copies


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language has half of them."""
    return with_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of all documents with the same text."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of the mix: some documents twice, some once, some not."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return pack_table(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the places of the packed pieces."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = land(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
