"""Token counts of documents in flat token files that have no index.

A token file holds the ids of many documents, 16 bits each, with an end-of-document id after each
document.  The scan searches whole blocks of ids at once; a prefix scan over the blocks' totals then
joins documents that run from one block into the next.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.llm.corpus import documents
from tally.llm.tokens import word_encoder
from tally.workspace import fresh_dir

#: ``<|endoftext|>`` in the word tokenizer.
END_OF_DOCUMENT = 49407

BLOCK_TOKENS = 1 << 20

#: Plain files above this size are read in parts by many tasks.
WHOLE_FILE_BYTES = 1 << 27

#: The byte order mark of UTF-8.
MARK = b"\xef\xbb\xbf"


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_OF_DOCUMENT) -> None:
    """Write the ids of every text to gzipped token files in the new folder ``path``.

    Spark's text writer puts the end-of-document id after each row, as it would a line end, so the
    folder can be in any storage that Spark reaches.  Special strings in a text are ordinary text
    and never give that id.  A NULL text counts as empty.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, "H", special_text=False)
        for batch in batches:
            ids = [encoder.encode(text or b"") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], names=["ids"])

    (
        docs.select(F.col("text").cast("binary").alias("text"))
        .mapInArrow(encode, "ids binary")
        .select(F.col("ids").cast("string").alias("value"))
        .write.option("lineSep", end_id.to_bytes(2, "little").decode("latin-1"))
        .option("encoding", "ISO-8859-1")
        .option("compression", "gzip")
        .text(path)
    )


def read_blocks(packed: bytes, block_bytes: int) -> Iterator[bytes]:
    """The content of a token file, gzipped or plain, in blocks of ``block_bytes`` but for the last."""
    if packed[:2] != b"\x1f\x8b":
        yield from (packed[at : at + block_bytes] for at in range(0, len(packed), block_bytes))
        return
    block = b""
    while packed:  # one turn for each gzip member
        member = zlib.decompressobj(wbits=31)
        while not member.eof and (packed or block):
            more = member.decompress(packed, block_bytes - len(block))
            packed = member.unconsumed_tail or member.unused_data
            block += more
            if len(block) == block_bytes:
                yield block
                block = b""
            elif not more and not packed:
                break
    if block:
        yield block


def read_whole(path: str, length: str, limit: int) -> Column:
    """Whether one task reads the whole file: it is small, or its name says that it is gzipped."""
    return (F.col(length) <= limit) | F.col(path).endswith(".gz")


def ends_in_parts(spark: SparkSession, path: str, end_id: int, limit: int) -> DataFrame:
    """The places of the end ids in plain files above ``limit`` bytes: file, block, ends and stop, the ids in the file.

    Spark's text reader shares a file between tasks.  Its lines end here at the high byte of the end
    id, so an end id is a line that ends with the low byte, if it starts at an even place.  The places
    follow from the lengths of all lines before.
    """
    high, low = divmod(end_id, 256)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, last = 0, None
        for batch in batches:
            if not batch.num_rows:
                continue
            lines = batch.column("line").cast(pa.large_binary())
            _, offsets, content = lines.buffers()
            offsets = np.frombuffer(offsets, "<i8")[lines.offset : lines.offset + len(lines) + 1]
            sizes = np.diff(offsets)
            ending = sizes == 0 if low == high else sizes > 0
            if low != high and ending.any():
                ending[ending] = np.frombuffer(content, "u1")[offsets[1:][ending] - 1] == low
            names, parts = batch.column("file").to_pylist(), batch.column("part").to_numpy()
            cuts = [i for i in range(1, len(names)) if parts[i] != parts[i - 1] or names[i] != names[i - 1]]
            for start, stop in zip([0, *cuts], [*cuts, len(names)], strict=True):
                if low == MARK[-1] and parts[start] == 0 and last != names[start] and sizes[start] == 0:
                    ending[start] = True  # the low byte may be in the mark that was left out
                last = names[start]
                after = np.cumsum(sizes[start:stop] + 1)
                row = {"file": unquote(names[start]), "part": int(parts[start]), "number": number, "n_bytes": int(after[-1])}
                row |= {"size": batch.column("size")[start].as_py(), "ends": (after[ending[start:stop]] - 2).tolist()}
                yield pa.RecordBatch.from_pylist([row], schema=found)
                number += 1

    found = pa.schema([(name, pa.int64()) for name in ("part", "number", "n_bytes", "size")])
    found = found.insert(0, pa.field("file", pa.string())).append(pa.field("ends", pa.list_(pa.int64())))
    lines = (
        spark.read.option("lineSep", chr(high))
        .option("encoding", "ISO-8859-1")
        .text(path)
        .where(~read_whole("_metadata.file_path", "_metadata.file_size", limit))
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("part"),
            F.col("_metadata.file_size").alias("size"),
            F.col("value").cast("binary").alias("line"),
        )
        .mapInArrow(search, "file string, part long, number long, n_bytes long, size long, ends array<long>")
    )
    in_order = Window.partitionBy("file").orderBy("part", "number")
    before = F.coalesce(F.sum("n_bytes").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # the text reader leaves out the bytes of a byte order mark at the start of a file
    left_out = F.when(F.sum("n_bytes").over(Window.partitionBy("file")) < F.col("size"), len(MARK)).otherwise(0)
    placed = lines.select(
        "file",
        F.row_number().over(in_order).cast("long").alias("block"),
        (before + left_out).alias("first"),
        (F.lit(0) if low == MARK[-1] else left_out).alias("lowest"),
        F.lead("part").over(in_order).isNull().alias("last"),
        "size",
        "ends",
    )
    ends = F.filter(
        F.transform("ends", lambda end: end + F.col("first")),
        lambda end: (end % 2 == 0) & (end >= F.col("lowest")) & (end < F.col("size") - 1),
    )
    placed = placed.select(
        "file", "block", "last", F.shiftright("size", 1).alias("stop"), F.transform(ends, lambda end: F.shiftright(end, 1)).alias("ends")
    )
    cut_off = F.col("last") & (F.coalesce(F.array_max("ends"), F.lit(-1)) < F.col("stop") - 1)
    return placed.select(
        "file", "block", F.when(cut_off, F.array_append("ends", F.col("stop"))).otherwise(F.col("ends")).alias("ends"), "stop"
    )


def document_lengths(
    spark: SparkSession,
    path: str,
    end_id: int = END_OF_DOCUMENT,
    block_tokens: int = BLOCK_TOKENS,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """A row per document of the token files under ``path``.

    Returns file (its full path), document (its place in the file, from 0), start (ids before it in the file),
    n_tokens (without the end id) and ended: false for ids after the last end id of a file, which
    are a document that was cut off.  An empty file has no documents.  Gzipped files, whose names end
    in ``.gz`` and which may have 2 GB at most, and plain ones of up to ``whole_file_bytes`` are read by one task each.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file").to_pylist(), batch.column("content"), strict=True):
                held = None
                for number, block in enumerate(read_blocks(content.as_py(), 2 * block_tokens)):
                    if held:
                        yield found(*held, last=False)
                    held = (name, number, np.frombuffer(block, "<u2"))
                if held:
                    yield found(*held, last=True)

    def found(name: str, number: int, ids: np.ndarray, last: bool) -> pa.RecordBatch:
        ends = np.flatnonzero(ids == end_id).tolist()
        if last and ids[-1] != end_id:
            ends.append(len(ids))  # the end of the file ends its last document
        return pa.RecordBatch.from_pylist(
            [{"file": name, "block": number, "n_ids": len(ids), "ends": ends}],
            schema=pa.schema(
                [("file", pa.string()), ("block", pa.int64()), ("n_ids", pa.int64()), ("ends", pa.list_(pa.int64()))]
            ),
        )

    files = spark.read.format("binaryFile").load(path)
    whole = read_whole("path", "length", whole_file_bytes)
    blocks = files.where(whole).select(F.col("path").alias("file"), "content").mapInArrow(
        search, "file string, block long, n_ids long, ends array<long>"
    )
    in_order = Window.partitionBy("file").orderBy("block")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("n_ids").over(before), F.lit(0))
    ends = blocks.withColumn("first", first).select(
        "file",
        "block",
        F.transform("ends", lambda end: end + F.col("first")).alias("ends"),
        (F.col("first") + F.col("n_ids")).alias("stop"),
    )
    if not files.where(~whole).select("path").isEmpty():
        ends = ends.union(ends_in_parts(spark, path, end_id, whole_file_bytes))
    placed = ends.select(
        "file",
        "ends",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("last_end"),
        "stop",
    )
    start = F.when(F.col("at") == 0, F.col("last_end")).otherwise(F.get("ends", F.col("at") - 1)) + 1
    return (
        placed.select("*", F.posexplode("ends").alias("at", "end"))
        .withColumn("start", start)
        .select(
            "file",
            (F.col("documents") + F.col("at")).alias("document"),
            "start",
            (F.col("end") - F.col("start")).alias("n_tokens"),
            (F.col("end") < F.col("stop")).alias("ended"),
        )
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every stored document to token files, then count each one's tokens from the files alone.

    ``shard`` is the number of the file.
    """
    path = fresh_dir(spark, "token-files")
    write_token_files(documents(spark, data_dir), path)
    shard = F.regexp_extract("file", r"part-(\d+)", 1).cast("int")
    return document_lengths(spark, path).select(shard.alias("shard"), "document", "start", "n_tokens", "ended")
