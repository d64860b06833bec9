"""Nearest neighbours of vectors by an inverted-list index over learned centres.

Vectors are listed under the centre nearest to them, and a vector's neighbours are looked for in the lists
of the centres nearest to it.  How many lists that takes depends on the data, so it is measured against an
exact search for a few of the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.workspace import ensure_checkpoint_dir

#: Vectors in a list on average, and lists at most; beyond that lists grow and are searched in parts.
LIST_VECTORS, MAX_LISTS = 4_000, 4_096

#: Vectors that the centres are learned from, per centre, and rounds of learning.
SAMPLE_PER_LIST, ROUNDS = 50, 8

#: Vectors for which neighbours are also looked for exactly, and the share of those that the lists must hold.
TESTED_VECTORS, MIN_RECALL = 200, 0.96

#: Vectors of a list, and vectors looked for in it, that are compared in one piece of work.
PART_VECTORS = 8_000

#: A neighbour: its similarity, and its id below zero, so that the smaller of equals comes first.
FOUND = "array<struct<similarity: double, minus_id: bigint>>"


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (of length 1) for each row of ``vectors`` (vec_id, embedding) that has a direction."""
    size = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    return (
        vectors.where("vec_id IS NOT NULL AND size(embedding) > 0")
        .where(F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))))
        .select("vec_id", "embedding", size.alias("size"))
        .where("size > 0")
        .select("vec_id", F.transform("embedding", lambda x: x.cast("double") / F.col("size")).alias("scaled"))
        .select("vec_id", F.transform("scaled", lambda x: (x / norm).cast("float")).alias("vector"))
    )


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists of numbers as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def learn_centres(vectors: np.ndarray, n: int) -> np.ndarray:
    """Directions around which unit vectors gather, by k-means on the sphere."""
    centres = vectors[np.random.default_rng(0).choice(len(vectors), min(n, len(vectors)), replace=False)]
    for _ in range(ROUNDS if n > 1 else 0):
        sums = np.zeros_like(centres)
        np.add.at(sums, (vectors @ centres.T).argmax(axis=1), vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a batch by the number of dimensions of their vectors."""
    lengths = batch.column("n_dims").to_numpy()
    for n_dims in np.unique(lengths).tolist():
        yield n_dims, batch.filter(pa.array(lengths == n_dims))


def top(similarity: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` greatest values of each row, in any order."""
    return np.argpartition(-similarity, k - 1, axis=1)[:, :k] if similarity.shape[1] > k else np.tile(np.arange(similarity.shape[1]), (len(similarity), 1))


def learn_lists(points: DataFrame) -> dict[int, np.ndarray]:
    """Centres for each number of dimensions, from a bounded sample of ``points``."""
    centres = {}
    for n_dims, n in points.groupBy("n_dims").count().collect():
        n_lists = min(MAX_LISTS, math.ceil(n / LIST_VECTORS))
        drawn = F.pmod(F.xxhash64("point_id"), F.lit(n)) < n_lists * SAMPLE_PER_LIST
        sample = points.where((F.col("n_dims") == n_dims) & drawn).select("vector").toArrow()
        if n_lists > 1 and len(sample) >= n_lists:
            centres[n_dims] = learn_centres(matrix(sample.column("vector")), n_lists)
    return centres


def needed_lists(points: DataFrame, centres: dict[int, np.ndarray], k: int) -> dict[int, int]:
    """How many of the nearest lists hold ``MIN_RECALL`` of the true neighbours of some tested vectors."""
    needed = {}
    for n_dims, lists in centres.items():
        own = points.where(F.col("n_dims") == n_dims)
        tested = own.orderBy(F.xxhash64("point_id", F.lit(1))).limit(TESTED_VECTORS).select("point_id", "vector").toArrow()
        ids, vectors = tested.column("point_id").to_numpy(), matrix(tested.column("vector"))
        nearness = (-(vectors @ lists.T)).argsort(axis=1).argsort(axis=1)  # each list's place in a vector's order

        def search(batches: Iterator[pa.RecordBatch], ids=ids, vectors=vectors, lists=lists, nearness=nearness) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                others = matrix(batch.column("vector"))
                similarity = vectors @ others.T
                similarity[ids[:, None] == batch.column("point_id").to_numpy()] = -2
                best, held = top(similarity, k), (others @ lists.T).argmax(axis=1)
                rows = np.repeat(np.arange(len(ids)), best.shape[1])
                columns = (rows, similarity[rows, best.ravel()].astype(float), nearness[rows, held[best.ravel()]])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["tested", "similarity", "place"])

        found = own.select("point_id", "vector").mapInArrow(search, "tested long, similarity double, place long")
        rank = F.row_number().over(Window.partitionBy("tested").orderBy(F.desc("similarity")))
        places = found.withColumn("rank", rank).where(F.col("rank") <= k).select("place").toArrow().column("place").to_numpy()
        needed[n_dims] = int(np.quantile(places, MIN_RECALL, method="higher")) + 1
    return needed


def listed(points: DataFrame, centres: dict[int, np.ndarray], needed: dict[int, int]) -> DataFrame:
    """``points`` with lists: the numbers of the lists to search, the one that holds the point first."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n_dims, rows in by_length(batch):
                lists = np.zeros((len(rows), 1), np.int64)
                if n_dims in centres:
                    lists = (-(matrix(rows.column("vector")) @ centres[n_dims].T)).argsort(axis=1)[:, : needed[n_dims]]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(lists.tolist(), pa.list_(pa.int64()))], names=[*rows.schema.names, "lists"])

    return points.mapInArrow(place, "point_id long, n_dims int, vector array<float>, lists array<long>")


def search_lists(points: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest others of each of ``points`` in the lists where it looks: point_id, found.

    Long lists, and long queues before them, are cut into parts that meet pairwise.
    """

    def compare(looked_for: pa.Table, held: pa.Table) -> pa.Table:
        ids, others = looked_for.column("point_id").to_numpy(), held.column("point_id").to_numpy()
        found = []
        if len(ids) and len(others):
            vectors, held_vectors = matrix(looked_for.column("vector")), matrix(held.column("vector"))
            for start in range(0, len(ids), 500):
                similarity = vectors[start : start + 500] @ held_vectors.T
                similarity[ids[start : start + 500, None] == others] = -2
                best = top(similarity, k)
                for values, names in zip(np.take_along_axis(similarity, best, axis=1).tolist(), others[best].tolist(), strict=True):
                    found.append([{"similarity": min(1.0, v), "minus_id": -i} for v, i in zip(values, names, strict=True) if v > -1.5])
        neighbour = pa.struct([("similarity", pa.float64()), ("minus_id", pa.int64())])
        return pa.table({"point_id": pa.array(ids[: len(found)], pa.int64()), "found": pa.array(found, pa.list_(neighbour))})

    looks = points.select("point_id", "n_dims", "vector", F.posexplode("lists").alias("at", "list"))
    parts = looks.groupBy("n_dims", "list").agg(
        F.ceil(F.count_if(F.col("at") == 0) / PART_VECTORS).alias("held_parts"), F.ceil(F.count("*") / PART_VECTORS).alias("queue_parts")
    )
    looks = looks.join(parts, ["n_dims", "list"])
    part = lambda n: F.pmod(F.xxhash64("point_id"), F.col(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    key, columns = ["n_dims", "list", "queue", "held"], ["point_id", "vector"]
    queued = looks.where("held_parts > 0").withColumn("queue", part("queue_parts")).withColumn("held", each("held_parts"))
    held = looks.where("at = 0").withColumn("held", part("held_parts")).withColumn("queue", each("queue_parts"))
    held = held.select(*key, *columns).toDF(*key, *columns)  # columns of its own, since both come from one table
    met = queued.select(*key, *columns).groupBy(*key).cogroup(held.groupBy(*key))
    return nearest(met.applyInArrow(compare, f"point_id long, found {FOUND}"), k)


def nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all neighbours found for each point."""
    best = F.slice(F.sort_array(F.flatten(F.collect_list("found")), asc=False), 1, k)
    return found.groupBy("point_id").agg(best.alias("found"))


def nearest_neighbours(vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most similar others of each row of ``vectors`` (vec_id, embedding), by the cosine.

    Returns vec_id, neighbour_rank (from 1), neighbour_id and similarity.  Only vectors with the same number
    of dimensions are compared; those that are NULL, empty, all zeros or hold a NULL or non-finite number are
    left out.  The lists searched hold about ``MIN_RECALL`` of the true neighbours.  On data without any
    structure that can take most of the lists.

    Equal vectors are searched for once, as one point with its ``k`` + 1 smallest ids.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    units = unit_vectors(vectors).checkpoint()
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    copies = units.withColumn("copy", copy).where(F.col("copy") <= k + 1).groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    points = copies.select(F.col("ids")[0].alias("point_id"), F.size("vector").alias("n_dims"), "vector", "ids").checkpoint()
    plain = points.select("point_id", "n_dims", "vector")
    centres = learn_lists(plain)
    found = search_lists(listed(plain, centres, needed_lists(plain, centres, k)).checkpoint(), k)

    with_ids = lambda similarity: F.transform("ids", lambda i: F.struct(similarity.alias("similarity"), (-i).alias("minus_id"))).alias("found")
    others = found.select("point_id", F.inline("found")).select("point_id", "similarity", (-F.col("minus_id")).alias("other"))
    others = others.join(points.select(F.col("point_id").alias("other"), "ids"), "other").select("point_id", with_ids(F.col("similarity")))
    best = nearest(others.union(points.select("point_id", with_ids(F.lit(1.0)))), k + 1)
    best = points.select("point_id", "vector").join(best, "point_id").select("vector", "found").checkpoint()
    ranked = F.slice(F.filter("found", lambda other: other["minus_id"] != -F.col("vec_id")), 1, k)
    return (
        units.join(best, "vector")
        .select("vec_id", F.posexplode(ranked).alias("at", "other"))
        .select("vec_id", (F.col("at") + 1).alias("neighbour_rank"), (-F.col("other.minus_id")).alias("neighbour_id"), "other.similarity")
    )
