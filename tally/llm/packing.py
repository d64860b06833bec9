"""Packing token sequences: documents share fixed-size training sequences with little padding.

Best-two-fit: fill a sequence greedily with the largest pieces that fit, then replace its smallest
piece with two unpacked pieces that fill the widened gap more tightly.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.corpus import documents, land
from tally.llm.tokens import word_encoder

CAPACITY = 4096
END_OF_DOCUMENT = 1

#: Pieces packed together in one task.  More would fill sequences no better.
PIECES_PER_GROUP = 50_000


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of indices into ``lengths``, each of 1 to ``capacity``.

    The lengths still to be packed are the set bits of one integer, so the largest that fits a
    gap is found with a mask.
    """
    waiting: dict[int, list[int]] = {}
    for index, length in enumerate(lengths):
        waiting.setdefault(length, []).append(index)
    sizes = sum(1 << length for length in waiting)

    def largest(limit: int) -> int:
        return (sizes & ((2 << limit) - 1)).bit_length() - 1 if limit > 0 else 0

    def take(size: int) -> int:
        nonlocal sizes
        index = waiting[size].pop()
        if not waiting[size]:
            sizes ^= 1 << size
        return index

    sequences = []
    while sizes:
        packed, gap, size = [], capacity, 0
        while (fits := largest(gap)) > 0:
            size = fits
            packed.append(take(size))
            gap -= size
        if gap:
            pair, best = None, size
            first = largest(gap + size)
            while first > 0 and 2 * first > best and best < gap + size:
                second = largest(min(first, gap + size - first))
                if second == first and len(waiting[first]) < 2:
                    second = largest(first - 1)
                if second > 0 and first + second > best:
                    pair, best = (first, second), first + second
                first = largest(first - 1)
            if pair:
                smallest = packed.pop()
                packed += [take(part) for part in pair]
                waiting[size].append(smallest)
                sizes |= 1 << size
        sequences.append(packed)
    return sequences


def token_pieces(
    docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Tokenize whole texts and cut only those that exceed ``capacity`` tokens.

    Each document is its token ids and an end-of-document id; a NULL text counts as empty and so
    has one token.  Returns a row per piece: piece_id (unique), doc_id, piece (from 0), start (the
    document's ids before it), length, ids_crc32 (of the ids as little-endian 32-bit integers) and,
    if asked for, the ids.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, "I")
        end = array("I", [END_OF_DOCUMENT]).tobytes()
        next_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows, numbers, starts, lengths, sums, pieces = [], [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = memoryview(encoder.encode(text or b"") + end)
                for start in range(0, len(ids), 4 * capacity):
                    part = ids[start : start + 4 * capacity]
                    rows.append(row)
                    numbers.append(start // (4 * capacity))
                    starts.append(start // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        pieces.append(array("I", part.tobytes()).tolist())
            columns = [
                pa.array(range(next_id, next_id + len(rows)), pa.int64()),
                batch.column("doc_id").take(pa.array(rows, pa.int64())),
                pa.array(numbers, pa.int32()),
                *(pa.array(values, pa.int64()) for values in (starts, lengths, sums)),
            ]
            next_id += len(rows)
            if with_ids:
                columns.append(pa.array(pieces, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    schema = T.StructType().add("piece_id", "long").add("doc_id", docs.schema["doc_id"].dataType)
    schema = schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids_crc32", "long")
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each row of ``pieces`` a sequence_id and its offset there, gapless from 0.

    ``pieces`` is a stored table with piece_id and length.  Rows are dealt at random into groups of
    bounded size that are packed side by side; a group leaves at most a few sequences part-filled.
    """

    def place(group: pa.Table) -> pa.Table:
        first = group.column("group")[0].as_py() << 32
        lengths = group.column("length").to_pylist()
        sequence, offset = [0] * len(lengths), [0] * len(lengths)
        for number, members in enumerate(best_two_fit(lengths, capacity)):
            filled = 0
            for member in members:
                sequence[member], offset[member] = first + number, filled
                filled += lengths[member]
        placed = group.drop_columns("group").append_column("sequence_id", pa.array(sequence, pa.int64()))
        return placed.append_column("offset", pa.array(offset, pa.int64()))

    groups = -(-pieces.count() // PIECES_PER_GROUP) or 1
    schema = T.StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("piece_id"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(place, schema)


def packed_sequences(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """The training sequences themselves: sequence_id, ids, and the doc_ids in their order."""
    pieces = land(token_pieces(docs, capacity, tokenizer, with_ids=True), "token-pieces")
    places = pack(pieces.select("piece_id", "length"), capacity).drop("length")
    member = F.struct("offset", "doc_id", "ids")
    members = F.sort_array(F.collect_list(member), asc=True)
    return (
        pieces.join(places, "piece_id")
        .groupBy("sequence_id")
        .agg(members.alias("members"))
        .select("sequence_id", F.flatten("members.ids").alias("ids"), F.col("members.doc_id").alias("doc_ids"))
    )


def pack_table(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack(land(token_pieces(docs), "token-pieces")).drop("piece_id")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every stored document into sequences of at most 4096 tokens."""
    return pack_table(documents(spark, data_dir))
