"""A manifest that proves each document of a corpus unchanged: hash trees with a proof for every leaf.

Every document is hashed into a leaf.  The leaves of a language form a tree in which each parent is
the hash of a run of ``FAN_OUT`` neighbours, and the languages' roots form a tree of the same kind.  At
each level, lag and lead columns bring every node the others of its run, and the first node of a run
makes the parent.  Whoever holds the root can check a single document with its proof alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.corpus import land

FAN_OUT = 8

#: What a leaf covers, in this order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

#: Neighbours that one window sorts; whole runs, so that none is cut.
WINDOW_NODES = FAN_OUT**4


def digest(text: Column) -> Column:
    """SHA-256 in lower-case hexadecimal digits."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """The hash of a document's values, each as its size in bytes, a colon and itself; NULL is a dash."""
    written = [value.cast("string") for value in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in written)))


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with position, from 0 in each tree by ``order``, and n_nodes, the rows of its tree.

    Rows are counted in ranges of even size first, so a tree of any size is spread over many tasks.
    """
    ranged = land(rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id()), "leaf-ranges")
    in_tree = Window.partitionBy("tree")
    earlier = in_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("tree", "range").agg(F.count("*").alias("n"))
    ranges = ranges.select(
        F.col("tree").alias("of_tree"),
        F.col("range").alias("of_range"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(in_tree).alias("n_nodes"),
    )
    place = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return (
        ranged.withColumn("place", place)
        .join(ranges, F.expr("tree <=> of_tree AND range = of_range"))
        .withColumn("position", F.col("before") + F.col("place"))
        .select(*rows.columns, "position", "n_nodes")
    )


def with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` with before and after, the joined hashes of the others in each node's run."""
    near = f"OVER (PARTITION BY tree, position div {WINDOW_NODES} ORDER BY position)"
    slot = f"position % {FAN_OUT}"
    steps = range(1, FAN_OUT)
    before = [f"IF({slot} >= {n}, lag(digest, {n}) {near}, NULL)" for n in reversed(steps)]
    after = [f"IF({slot} < {FAN_OUT - n} AND position + {n} < n_nodes, lead(digest, {n}) {near}, NULL)" for n in steps]
    return nodes.selectExpr(
        "*", f"concat_ws('', {', '.join(before)}) AS before", f"concat_ws('', {', '.join(after)}) AS after"
    )


def parents(nodes: DataFrame) -> DataFrame:
    """The next level.  The only node of a tree is its root and stays as it is."""
    parent = F.when(F.col("n_nodes") > 1, digest(F.concat("digest", "after"))).otherwise(F.col("digest"))
    firsts = with_siblings(nodes).where(F.col("position") % FAN_OUT == 0)
    return firsts.select(
        "tree",
        F.expr(f"position div {FAN_OUT}").alias("position"),
        F.ceil(F.col("n_nodes") / FAN_OUT).alias("n_nodes"),
        parent.alias("digest"),
    )


def no_steps() -> Column:
    return F.array().cast("array<struct<before: string, after: string>>")


def tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """The levels of all trees from ``leaves`` (tree, position, n_nodes, digest and others) to the roots."""
    levels = [leaves]
    widest = leaves.agg(F.max("n_nodes")).first()[0] or 0
    while widest > 1:
        levels.append(land(parents(levels[-1]), "tree-level"))
        widest = -(-widest // FAN_OUT)
    return levels


def proven(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves of ``levels`` with the columns of ``tops`` (tree, proof and others) for their tree.

    The proof of a tree's root is continued down to each leaf: before it comes an entry for each level
    from the leaf up, with the hashes before and after in the run.
    """
    above = tops.withColumn("position", F.lit(0))
    for level in reversed(levels):
        others = [name for name in tops.columns if name not in ("tree", "proof")]
        above = above.select(F.col("tree").alias("of_tree"), F.col("position").alias("parent"), F.col("proof").alias("further"), *others)
        step = F.when(F.col("n_nodes") > 1, F.array(F.struct("before", "after"))).otherwise(no_steps())
        above = (
            with_siblings(level)
            .join(above, F.expr(f"tree <=> of_tree AND position div {FAN_OUT} = parent"))
            .select(*level.columns, *others, F.concat(step, "further").alias("proof"))
        )
    return above


def manifest(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The manifest of ``docs``, a row per document: doc_id, ``keep``, leaf, subroot, root and proof.

    Documents follow each other by doc_id within their language and languages by name, a missing value
    first; rows that share a doc_id follow by their leaf.  ``subroot`` is the root of the language.  The
    proof leads from the leaf through the subroot to the root.  Equal tables have equal roots, in
    whatever order their rows are stored.
    """
    rows = docs.select(
        F.struct("doc_id", *keep).alias("row"),
        F.col("lang").alias("tree"),
        leaf_digest(*map(F.col, COLUMNS)).alias("digest"),
        F.monotonically_increasing_id().alias("stored"),  # spreads rows that repeat exactly
    )
    hashed = land(rows.withColumn("id", F.col("row.doc_id")), "leaves")
    leaves = land(numbered(hashed, ["id", "digest", "stored"]).drop("id", "stored"), "numbered-leaves")
    levels = tree_levels(leaves)

    by_name = Window.orderBy("tree")  # one row per language
    subroots = levels[-1].select(
        F.lit(0).alias("tree"),
        (F.row_number().over(by_name) - 1).cast("long").alias("position"),
        F.count("*").over(Window.partitionBy()).alias("n_nodes"),
        "digest",
        F.col("tree").alias("language"),
    )
    top_levels = tree_levels(land(subroots, "subroots"))
    root = top_levels[-1].select("tree", F.col("digest").alias("root"), no_steps().alias("proof"))
    tops = proven(top_levels, root).selectExpr("language AS tree", "digest AS subroot", "root", "proof")
    return proven(levels, land(tops, "top-tree")).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def folded_root(leaf: str, proof: str = "proof") -> Column:
    """The root that a leaf and its proof lead to; it is the manifest's root only if the leaf is unchanged."""
    return F.aggregate(
        proof, F.col(leaf), lambda found, step: digest(F.concat(step["before"], found, step["after"]))
    )


def proof_digest(proof: str = "proof") -> Column:
    """One hash of all hashes in a proof."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))
