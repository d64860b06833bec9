import hashlib

import pytest

from tally.llm.manifest import folded_root, manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root int, tree string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 9, "": 1, "é": 64}, {"a": 65, "b": 8}, {str(i): 2 for i in range(10)}])
def test_roots_and_proofs(spark, sizes):
    rows = [(i // 2 or None, "s", lang, i, "é" * i, 0, "x") for lang, n in sizes.items() for i in range(n)]
    rows += rows[-1:]  # a repeated row
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest(docs, keep=("n_chars", "tree")).withColumn("folded", folded_root("leaf")).collect()
    ordered = sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, plain_leaf(r)))
    subroots = {lang: plain_root([plain_leaf(r) for r in ordered if r[2] == lang]) for lang in dict.fromkeys(r[2] for r in ordered)}
    root = plain_root(list(subroots.values()))
    assert sorted((r.n_chars, r.leaf, r.subroot) for r in found) == sorted((r[3], plain_leaf(r), subroots[r[2]]) for r in rows)
    assert {r.root for r in found} == {r.folded for r in found} == {root}


def test_a_missing_value_differs_from_an_empty_one(spark):
    rows = [(None,) * 7, (None, "", None, None, "", None, None)]
    leaves = [r.leaf for r in manifest(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(leaves) == sorted([sha("-----"), sha("-0:--0:")])


def test_an_empty_table(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []
