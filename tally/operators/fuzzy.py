"""Matching hand-written names with the people they belong to, slips of the pen allowed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters that may be missing, added or wrong in all.
MAX_DISTANCE = 2


def piece(text: str, length: str, number: str, shift: str = "0") -> Column:
    """One of the pieces into which a text of ``length`` letters falls, cut from ``text`` at a shifted place."""
    start = f"{length} * {number} div {MAX_DISTANCE + 1}"
    size = f"{length} * ({number} + 1) div {MAX_DISTANCE + 1} - {start}"
    return F.expr(f"substring({text}, CAST({start} + {shift} + 1 AS INT), CAST({size} AS INT))")


def closest_names(written: DataFrame, known: DataFrame) -> DataFrame:
    """The people of ``known`` (person_id, block, name) nearest to each name of ``written`` (block, name).

    Names meet only within a block, and match if at most ``MAX_DISTANCE`` insertions, deletions and
    replacements of single characters turn one into the other.  Returns block, name, distance (the
    smallest), n_people who have it, and person_id, the smallest of them.  Names without a match are left out.

    With one piece more than there may be slips, a matching name has one piece of the known one unharmed,
    shifted by no more letters than were added or dropped before it.  So names meet by pieces, not
    all with all.  Equal names of a block are looked up once, however many people share them.

    Either side holds a name once for each of its pieces, many times its size as stored, from which Spark
    would choose to send it whole to every task.  So both sides are dealt out by piece.
    """
    lengths = F.expr(f"sequence(greatest(0, n - {MAX_DISTANCE}), n + {MAX_DISTANCE})")
    shifts, pieces = F.expr(f"sequence(-{MAX_DISTANCE}, {MAX_DISTANCE})"), F.expr(f"sequence(0, {MAX_DISTANCE})")
    people = (
        known.where("block IS NOT NULL AND name IS NOT NULL")
        .select("block", "person_id", F.col("name").alias("known_name"))
        .distinct()
        .groupBy("block", "known_name")
        .agg(F.count("*").alias("n_people"), F.min("person_id").alias("person_id"))
        .withColumn("length", F.length("known_name"))
        .withColumn("number", F.explode(pieces))
        .withColumn("piece", piece("known_name", "length", "number"))
    )
    looked_up = (
        written.where("block IS NOT NULL AND name IS NOT NULL")
        .select("block", "name", F.length("name").alias("n"))
        .distinct()
        .withColumn("length", F.explode(lengths))
        .withColumn("shift", F.explode(shifts))
        .where(f"abs(shift) + abs(n - length - shift) <= {MAX_DISTANCE}")
        .withColumn("number", F.explode(pieces))
        .where(f"length * number div {MAX_DISTANCE + 1} + shift >= 0")
        .withColumn("piece", piece("name", "length", "number", "shift"))
        .select("block", "name", "length", "number", "piece")
        .distinct()
    )
    return (
        looked_up.join(people.hint("merge"), ["block", "length", "number", "piece"])
        .select("block", "name", "known_name", "n_people", "person_id")
        .withColumn("distance", F.levenshtein("name", "known_name", MAX_DISTANCE))
        .where("distance >= 0")
        .distinct()
        .groupBy("block", "name", "distance")
        .agg(F.sum("n_people").alias("n_people"), F.min("person_id").alias("person_id"))
        .groupBy("block", "name")
        .agg(F.min(F.struct("distance", "n_people", "person_id")).alias("best"))
        .select("block", "name", "best.*")
    )
