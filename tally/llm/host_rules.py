"""Quality rules judged by host: a site whose pages mostly break a rule loses all of its pages.

Small sites have few pages to judge by, so each host's failure rate is drawn towards the rate of all
hosts by a beta prior that is fitted to them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.corpus import documents, land

SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: A host is rejected when it breaks a rule on more than this share of its documents.
HOST_LIMIT = 0.5

#: Weakest and strongest prior, in documents: one document never condemns a host, and hosts that do
#: not differ at all still count for something.
MIN_PRIOR, MAX_PRIOR = 2.0, 1_000_000.0


def rules() -> dict[str, Column]:
    """Whether a document breaks each rule.  The first two reject the document itself."""
    return {
        "short": F.expr("n_words < 50"),
        "repetitive": F.expr("100 * n_repeat_words > 50 * n_words"),
        "symbols": F.expr("10 * n_symbols > n_words"),
        "repeated_lines": F.expr("10 * n_dup_lines > 3 * n_lines"),
        "word_length": F.expr("word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    }


BASE_RULES = ("short", "repetitive")


def words_in_repeats(words: list[bytes]) -> int:
    """How many words lie in a window of three words that occurs twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    total = covered = 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            total += start + 3 - max(start, covered)
            covered = start + 3
    return total


def measure(packed: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one whole text in UTF-8; a faulty sequence counts as one character."""
    words = packed.split()
    lines = [line for line in packed.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        len(packed) - len(packed.translate(None, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        words_in_repeats(words),
    )


def text_measures(docs: DataFrame, host: str) -> DataFrame:
    """doc_id, host and the measures of each text; a NULL text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(text or b"") for text in batch.column("text").to_pylist()]
            columns = [pa.array([row[i] for row in found], pa.int64()) for i in range(len(MEASURES))]
            ids = [batch.column("doc_id"), batch.column("host")]
            yield pa.RecordBatch.from_arrays(ids + columns, names=["doc_id", "host", *MEASURES])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("host", docs.schema[host].dataType)])
    for name in MEASURES:
        schema = schema.add(name, "long")
    return docs.select("doc_id", F.col(host).alias("host"), F.col("text").cast("binary").alias("text")).mapInArrow(count, schema)


def host_verdicts(measured: DataFrame) -> DataFrame:
    """Each host's documents, its failure rate per rule after shrinking, and whether it is kept."""
    names = list(rules())
    failed = [F.avg(rule.cast("double")).alias(name) for name, rule in rules().items()]
    hosts = measured.groupBy("host").agg(F.count("*").alias("n_docs"), *failed)
    spread = hosts.agg(
        F.avg(1 / F.col("n_docs")).alias("noise"),
        *(F.avg(name).alias(name) for name in names),
        *(F.var_pop(name).alias(f"{name}_spread") for name in names),
    ).first()
    rates = {}
    for name in names:
        mean = spread[name] or 0.0
        chance = mean * (1 - mean)
        between = (spread[f"{name}_spread"] or 0.0) - chance * (spread["noise"] or 0.0)  # beyond that of small samples
        prior = min(MAX_PRIOR, max(MIN_PRIOR, chance / between - 1)) if between > 0 else MAX_PRIOR
        rates[name] = (F.col(name) * F.col("n_docs") + mean * prior) / (F.col("n_docs") + prior)
    shrunk = hosts.withColumns(rates)
    return shrunk.withColumn("host_kept", F.greatest(*names) <= HOST_LIMIT)


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measure each document of ``docs`` (doc_id, text and the column ``host``) and decide if it stays.

    A document is rejected if it is too short or repeats itself (base_failed), or if its host is
    rejected.  Documents without a host are judged as one host.
    """
    measured = land(text_measures(docs, host), "text-measures")
    verdicts = host_verdicts(measured).select(F.col("host").alias("judged"), "host_kept")
    base_failed = F.lit(False)
    for name in BASE_RULES:
        base_failed = base_failed | rules()[name]
    return (
        measured.join(verdicts, F.col("host").eqNullSafe(F.col("judged")))
        .withColumn("base_failed", base_failed)
        .select("doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & F.col("host_kept")).alias("kept"))
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every stored document by the rules and by its source."""
    return judge(documents(spark, data_dir))
