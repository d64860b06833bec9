"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in few bits agree on whole blocks of bits.  They meet by those blocks,
and their distance is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.components import connected_components
from tally.llm.corpus import documents, land, with_ids

SHINGLE_WORDS = 3

#: Bits in which linked fingerprints may differ.  ``midpoints`` holds for two.
MAX_DISTANCE = 2
HASH_SEED = 42
BITS = 64

#: Fingerprints that share blocks and are compared pair by pair; larger groups go by ``midpoints``.
PAIRWISE_LIMIT = 200


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: each bit is 1 if it is set in over half of the shingles' hashes.

    ASCII letters are lower-cased.  A text with fewer words than a shingle is one shingle; one
    without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
        n = len(words) - shingle_words + 1
    set_bits = np.zeros(BITS, np.uint64)
    for _ in range(0, n, 1 << 16):
        hashes = map(xxhash.xxh64_intdigest, islice(shingles, 1 << 16), repeat(HASH_SEED))
        bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8), bitorder="little")
        set_bits += bits.reshape(-1, BITS).sum(axis=0)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the 64-bit fingerprint of each whole text, as a signed integer."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text or b"", shingle_words) for text in batch.column("text").to_pylist()]
            signed = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), signed], names=["doc_id", "fingerprint"])

    schema = T.StructType([docs.schema["doc_id"]]).add("fingerprint", "long")
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(hash_texts, schema)


def block_keys(fingerprint: str) -> F.Column:
    """Every pair of blocks of a fingerprint, each as one integer.

    With two blocks more than bits that may differ, close fingerprints agree on at least two.
    """
    n = MAX_DISTANCE + 2
    edges = [BITS * i // n for i in range(n + 1)]
    blocks = [
        F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        for low, high in zip(edges, edges[1:])
    ]
    return F.array(*(F.xxhash64(F.lit(i), F.lit(j), blocks[i], blocks[j]) for i, j in combinations(range(n), 2)))


def spanning_links(prints: list[int]) -> list[tuple[int, int]]:
    """Verified links that connect all fingerprints which verified pairs connect, without every pair."""
    links, left = [], sorted(prints)
    while left:
        reached = [left.pop()]
        for one in reached:
            near, far = [], []
            for other in left:
                close = ((one ^ other) & (1 << BITS) - 1).bit_count() <= MAX_DISTANCE
                (near if close else far).append(other)
            links += [(one, other) for other in near]
            reached += near
            left = far
    return links


def midpoints(prints: DataFrame) -> DataFrame:
    """Links between fingerprints at most two bits apart, in time linear in their number.

    Each fingerprint names itself and all that differ from it in one bit.  Two that name the same
    one are at most two bits apart, and two at most two bits apart name the same one.
    """
    flips = F.array(F.lit(0).cast("long"), *(F.lit((1 << bit) - (1 << BITS) * (bit == BITS - 1)) for bit in range(BITS)))
    named = prints.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("named")
    )
    least = named.groupBy("named").agg(F.min("fingerprint").alias("other"), F.count("*").alias("n")).where("n > 1")
    return named.join(least, "named").where("fingerprint <> other").select("fingerprint", "other").distinct()


def close_links(prints: DataFrame) -> DataFrame:
    """Links (fingerprint, other) that connect all distinct fingerprints at most two bits apart."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for group in batch.column("prints").to_pylist() for link in spanning_links(group)]
            columns = zip(*links, strict=True) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["fingerprint", "other"])

    keyed = prints.select("fingerprint", F.explode(block_keys("fingerprint")).alias("key"))
    shared = land(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-blocks")
    few = keyed.join(shared.where(F.col("n") <= PAIRWISE_LIMIT), "key").groupBy("key")
    links = few.agg(F.collect_list("fingerprint").alias("prints")).select("prints")
    links = links.mapInArrow(verify, "fingerprint long, other long")
    crowded = shared.where(F.col("n") > PAIRWISE_LIMIT)
    if not crowded.isEmpty():
        many = keyed.join(crowded, "key", "left_semi").select("fingerprint").distinct()
        links = links.union(midpoints(many))
    return links


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The fingerprint and near-duplicate component of each document of ``docs`` (doc_id, text).

    A component holds all documents that links of at most two differing bits connect, directly or
    through others, and is named by its smallest doc_id (NULL if none of its rows has one).  A NULL
    text counts as empty.  Returns doc_id, fingerprint (16 hexadecimal digits), component_id.
    """
    hashed = land(fingerprints(docs, shingle_words), "fingerprints")
    prints = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = close_links(prints.select("fingerprint")).toDF("node", "other")
    parts = connected_components(links)
    placed = land(
        prints.join(parts, prints["fingerprint"] == parts["node"], "left").select(
            "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
        ),
        "components",
    )
    named = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return hashed.join(placed.join(named, "component"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate component: the one with the smallest doc_id.

    Documents without a doc_id cannot be told apart, so all of them stay.
    """
    return with_ids(docs, near_copies(docs).where("doc_id = component_id OR doc_id IS NULL"))


def link_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the near-duplicates among all stored documents."""
    return near_copies(documents(spark, data_dir))
