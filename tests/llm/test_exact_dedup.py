import hashlib
import re
from collections import defaultdict

import pytest

from tally.llm import exact_dedup


def expected(rows):
    groups = defaultdict(list)
    normal = {}
    for place, (doc_id, text) in enumerate(rows):
        normal[place] = re.sub("[ \t-\r]+", " ", text or "")
        groups[normal[place]].append((doc_id is None, doc_id, place))
    out = []
    for text, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1] or 0, m[2]))
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(doc_id, keep[1], len(members), digest) for _, doc_id, _ in members]
    return sorted(out, key=str)


def found(rows):
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows), key=str)


ODD = [
    (5, None), (3, ""), (9, "a  b"), (4, "a\n\tb"), (4, "a\n\tb"), (None, "a b"), (7, " a b"), (8, "a b "),
    (None, "only"), (None, "only"), (11, "x" * 100_000), (10, "x" * 100_000), (12, "a\x85b"), (13, "a\xa0b"),
]


@pytest.mark.parametrize("table_bytes", [1, 40, 1 << 20])
def test_odd_rows_match_at_any_table_size(spark, monkeypatch, table_bytes):
    folds = exact_dedup.fold_copies(spark.createDataFrame(ODD, "doc_id long, text string"))
    assert folds.count() <= len(ODD)

    def match_small(batches, level, id_type, whole=exact_dedup.match_bucket):
        exact_dedup.TABLE_BYTES = table_bytes
        return whole(batches, level, id_type)

    monkeypatch.setattr(exact_dedup, "match_bucket", match_small)
    docs = spark.createDataFrame(ODD, "doc_id long, text string").repartition(5)
    rows = exact_dedup.exact_copies(docs).collect()
    assert found(rows) == expected(ODD)
    kept = [r for r in rows if r.kept]
    assert len(kept) == len({r.text_sha256 for r in rows}) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_stored_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = exact_dedup.mark_exact_copies(spark, small_dir).collect()
    assert found(rows) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_documents_that_stay_keep_their_columns(spark):
    docs = spark.createDataFrame(
        [(2, "a b", "x", 1), (1, "a  b", "y", 2), (1, "a  b", "y", 2), (3, None, None, None)],
        "doc_id long, text string, fold_id string, row int",
    )
    kept = exact_dedup.without_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect())) == [(1, "a  b", "y", 2), (3, None, None, None)]


def test_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.exact_copies(empty).collect() == []
    assert exact_dedup.without_copies(empty).collect() == []
