"""Mixing sources to target weights, to the exact word.

Documents of a source are put in a random order by a hash of their id.  A running total of their sizes
says which of them the source's budget reaches; sources with more budget than words are read again
from the start.  The running total is taken in two steps, within ranges of the order and over the
ranges' totals, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.corpus import WORD_PATTERN, documents, land

#: Weights dealt to the sources in order, again and again.
WEIGHTS = (5, 2, 1)

#: Words in the mix for each word in the corpus, and the most often that a source is read.
MIX_SHARE = 1.5
MAX_EPOCHS = 2

#: Documents in a range of a source's order, on average.
RANGE_DOCS = 4_000


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: source, source_size, target.

    The mix is shared by weight.  No source gives more than ``MAX_EPOCHS`` times its size; what it
    cannot give goes to the others by weight.  So each source gives either its limit or its weight
    times one common level, and that level is the highest that any choice of full sources leads to.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(WEIGHTS)
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), place + 1))
        .withColumn("limit", F.col("source_size") * MAX_EPOCHS)
    )
    everything = Window.partitionBy()
    first_full = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(first_full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(first_full.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * MIX_SHARE - full) / sharing
    return (
        sources.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).cast("double").alias("target"))
    )


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How many words the mix takes from each document of ``docs`` (doc_id, text, source).

    A document's size is its number of words, 0 for a NULL text.  ``epochs`` whole copies are taken
    and then its first ``part`` words, which is 0 or the whole size for all but one document of a
    source.  Returns doc_id, size, source_size, target, epochs, part and taken, the words in all.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sizes = land(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    targets = land(source_targets(sizes), "source-targets")

    ranges = sizes.count() // RANGE_DOCS + 1
    key = F.xxhash64("doc_id", F.lit(seed))
    dealt = sizes.withColumn("key", F.shiftrightunsigned(key, 33)).withColumn(
        "range", F.shiftright(F.col("key") * ranges, 31)
    )
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("source", "range")
        .agg(F.sum("size").alias("words"))
        .select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("range_start"))
    )
    budgets = starts.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source"))
    budgets = budgets.select("r.*", "source_size", "target")

    in_range = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
    ordered = dealt.withColumn("before", F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    epochs = F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))), F.lit(0))
    left = F.floor("target") - F.col("epochs") * F.col("source_size") - F.col("range_start") - F.col("before")
    return (
        ordered.alias("d")
        .join(budgets.alias("b"), F.expr("d.source <=> b.source AND d.range = b.range"))
        .withColumn("epochs", epochs)
        .withColumn("part", F.greatest(F.lit(0), F.least("size", left)))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "epochs",
            "part",
            (F.col("epochs") * F.col("size") + F.col("part")).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document whole and as often as it is taken, with the columns of ``docs``.

    The document at which a source's budget ends is in the mix if the budget reaches its middle.  Documents
    without words are not in the mix.  ``doc_id`` names a document; rows that repeat one are taken as one of
    them.
    """
    times = F.col("epochs") + (2 * F.col("part") >= F.col("size")).cast("int")
    taken = mix(docs, seed).where("size > 0").groupBy("doc_id").agg(F.max(F.struct("size", times.alias("times")))["times"].alias("times"))
    copies = taken.where("times > 0").select("doc_id", F.explode(F.expr("sequence(1, CAST(times AS INT))")).alias("copy"))
    return docs.select(F.struct("*").alias("row")).join(copies, F.expr("row.doc_id <=> doc_id")).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all stored documents: one and a half times the corpus, sources weighted 5, 2, 1."""
    return mix(documents(spark, data_dir)).drop("epochs", "part")
