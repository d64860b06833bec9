"""Exact de-duplication by comparing whole texts in hash buckets that fit memory.

The method is a Grace hash: records are partitioned by a hash into buckets, each bucket is matched in
a hash table that compares complete texts, and what does not fit is partitioned again with another
hash.  Spark's shuffles and written tables hold the partitions.  Copies that arrive together are
folded into one record first, so a text that makes up much of the corpus reaches its bucket as a few
records only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tally.llm.corpus import documents, land

#: Text in a bucket on average, and in a task's table at most.
BUCKET_BYTES = 32 << 20
TABLE_BYTES = 128 << 20

#: A table that is too full gives up some of these parts of its texts.
PARTS = 16

#: White space that is not already a single plain space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalized(text: str) -> F.Column:
    """The text with each run of white space as one space, in UTF-8; empty for NULL."""
    return F.coalesce(F.regexp_replace(text, UNEVEN_SPACE, " "), F.lit("")).cast("binary")


def fold_copies(docs: DataFrame) -> DataFrame:
    """One row per distinct text of each batch that a task reads.

    Returns fold_id, row (the whole document with the smallest doc_id, a missing one last), doc_ids
    (that document's first), text_sha256 and n_bytes.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        id_type = to_arrow_type(docs_id_type)
        for batch in batches:
            copies: dict[bytes, list[int]] = {}
            for row, text in enumerate(batch.column("normal_text").to_pylist()):
                copies.setdefault(text, []).append(row)
            ids = batch.column("row").field("doc_id").to_pylist()
            groups = [sorted(rows, key=lambda row: (ids[row] is None, ids[row])) for rows in copies.values()]
            columns = [
                pa.array(range(next_id, next_id + len(groups)), pa.int64()),
                batch.column("row").take(pa.array([rows[0] for rows in groups], pa.int64())),
                pa.array([[ids[row] for row in rows] for rows in groups], pa.list_(id_type)),
                pa.array([hashlib.sha256(text).hexdigest() for text in copies], pa.string()),
                pa.array([len(text) for text in copies], pa.int64()),
            ]
            next_id += len(groups)
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    docs_id_type = docs.schema["doc_id"].dataType
    schema = (
        T.StructType()
        .add("fold_id", "long")
        .add("row", docs.schema)
        .add("doc_ids", T.ArrayType(docs_id_type))
        .add("text_sha256", "string")
        .add("n_bytes", "long")
    )
    rows = docs.select(F.struct("*").alias("row"), normalized("text").alias("normal_text"))
    return rows.mapInArrow(fold, schema)


def match_bucket(batches: Iterator[pa.RecordBatch], level: int, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Match one bucket's records by whole text; records that do not fit come back with their text.

    A dict is an open-addressing table that compares whole keys.  When its texts exceed
    ``TABLE_BYTES`` it gives up half of its parts, so all records of a text stay or go together.
    Each level keeps another part for last, so every text is matched in the end.
    """
    table: dict[bytes, list[tuple]] = {}
    names = ["fold_id", "first_id", "n_copies", "text", "keep_fold", "keep_id", "group_size"]
    types = [pa.int64(), id_type, pa.int64(), pa.binary(), pa.int64(), id_type, pa.int64()]

    def rows(records: list[tuple]) -> pa.RecordBatch:
        columns = zip(*records, strict=True) if records else [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    def part(text: bytes) -> int:
        return (hash(text) + level) % PARTS

    held, parts = 0, PARTS
    for batch in batches:
        spilled = []
        for *record, text in zip(*(batch.column(name).to_pylist() for name in names[:4]), strict=True):
            if parts < PARTS and part(text) >= parts:
                spilled.append((*record, text, None, None, None))
                continue
            if text not in table:
                table[text] = []
                held += len(text)
            table[text].append(tuple(record))
            while held > TABLE_BYTES and parts > 1:
                parts //= 2
                for leaving in [text for text in table if part(text) >= parts]:
                    spilled += [(*record, leaving, None, None, None) for record in table.pop(leaving)]
                    held -= len(leaving)
        yield rows(spilled)
    matched = []
    for copies in table.values():
        keep_fold, keep_id, _ = min(copies, key=lambda c: (c[1] is None, c[1], c[0]))
        size = sum(n for _, _, n in copies)
        matched += [(*record, None, keep_fold, keep_id, size) for record in copies]
        if len(matched) >= 10_000:
            yield rows(matched)
            matched = []
    yield rows(matched)


def match_folds(folds: DataFrame) -> DataFrame:
    """For each fold_id the fold and document that its text keeps, and how many documents share it."""
    id_type = folds.schema["doc_ids"].dataType.elementType
    arrow_id = to_arrow_type(id_type)
    schema = T.StructType().add("fold_id", "long").add("first_id", id_type).add("n_copies", "long")
    schema = schema.add("text", "binary").add("keep_fold", "long").add("keep_id", id_type).add("group_size", "long")
    waiting = folds.select(
        "fold_id",
        F.element_at("doc_ids", 1).alias("first_id"),
        F.size("doc_ids").cast("long").alias("n_copies"),
        normalized("row.text").alias("text"),
    )
    n_bytes = folds.agg(F.sum("n_bytes")).first()[0] or 0
    matched, level = None, 0
    while matched is None or n_bytes:
        bucket = F.xxhash64("text", F.lit(level))
        dealt = waiting.repartition(-(-n_bytes // BUCKET_BYTES) or 1, bucket)
        done = land(dealt.mapInArrow(lambda b, level=level: match_bucket(b, level, arrow_id), schema), "matched-texts")
        found = done.where("keep_fold IS NOT NULL").select("fold_id", "keep_fold", "keep_id", "group_size")
        matched = found if matched is None else matched.union(found)
        waiting = done.where("keep_fold IS NULL").select("fold_id", "first_id", "n_copies", "text")
        n_bytes = waiting.agg(F.sum(F.octet_length("text") + 1)).first()[0]
        level += 1
    return matched


def exact_copies(docs: DataFrame) -> DataFrame:
    """Which document stays for each document of ``docs`` (doc_id, text).

    Texts are equal when they are identical after replacing each run of white space by one space;
    NULL counts as empty.  Of equal texts, one row with the smallest doc_id stays, with a missing
    doc_id last.  Returns a row per document: doc_id, keep_id, group_size, kept, text_sha256 (of the
    normalized text).
    """
    folds = land(fold_copies(docs.select("doc_id", "text")), "folded-texts")
    return (
        folds.select("fold_id", "doc_ids", "text_sha256")
        .join(match_folds(folds), "fold_id")
        .select("*", F.posexplode("doc_ids").alias("at", "doc_id"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            ((F.col("fold_id") == F.col("keep_fold")) & (F.col("at") == 0)).alias("kept"),
            "text_sha256",
        )
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents of ``docs`` that stay, with all their columns."""
    folds = land(fold_copies(docs), "folded-texts")
    kept = match_folds(folds).where("fold_id = keep_fold").select("fold_id")
    return folds.join(kept, "fold_id", "left_semi").select("row.*")


def mark_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact copies among all stored documents."""
    return exact_copies(documents(spark, data_dir))
