import re
from collections import Counter, defaultdict

import pytest

from tally.llm import mixing


def plain_targets(sizes):
    """Share by weight, and share what full sources cannot take again until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(order)}
    targets, left, open_sources = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), set(order)
    while left > 1e-6 and open_sources:
        total = sum(weights[s] for s in open_sources)
        for source in open_sources:
            targets[source] += left * weights[source] / total
        left = 0.0
        for source in list(open_sources):
            if targets[source] >= 2 * sizes[source]:
                left += targets[source] - 2 * sizes[source]
                targets[source] = 2.0 * sizes[source]
                open_sources.remove(source)
    return targets


def check(rows, docs):
    words = {doc_id: len(re.findall("[^ \t-\r]+", text or "")) for doc_id, text, _ in docs}
    source_of = {doc_id: source for doc_id, _, source in docs}
    sizes = defaultdict(int)
    for doc_id, source in source_of.items():
        sizes[source] += words[doc_id]
    targets, taken = plain_targets(sizes), defaultdict(int)
    assert sorted(r.doc_id for r in rows) == sorted(words)
    for r in rows:
        source = source_of[r.doc_id]
        assert (r.size, r.source_size) == (words[r.doc_id], sizes[source])
        assert r.target == pytest.approx(targets[source]) and 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1


@pytest.mark.parametrize("range_docs", [1, 7, 20_000])
def test_stored_documents_meet_their_targets(spark, small_dir, monkeypatch, range_docs):
    monkeypatch.setattr(mixing, "RANGE_DOCS", range_docs)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "source")
    rows = mixing.mix_documents(spark, small_dir).collect()
    check(rows, [tuple(r) for r in docs.collect()])
    again = mixing.mix_documents(spark, small_dir).collect()
    assert sorted(rows) == sorted(again)


def test_odd_sources(spark):
    docs = [(1, "a b c", None), (2, None, None), (3, "", "empty"), (4, "w " * 5000, "z"), (5, "one", "a"), (6, "two\x85x", "é")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    check(mixing.mix(frame).collect(), docs)


def test_tables_without_words(spark):
    frame = spark.createDataFrame([(1, None, "a"), (None, "", "a")], "doc_id long, text string, source string")
    assert [(r.target, r.taken) for r in mixing.mix(frame).collect()] == [(0.0, 0), (0.0, 0)]
    assert mixing.mix(frame.limit(0)).collect() == []
    assert mixing.mixed_documents(frame).collect() == []


def test_the_mix_holds_whole_documents_near_the_words_taken(spark):
    docs = [(i, f" \n{i} two\tthree " + "w " * i, "abc"[i % 3], i, 0) for i in range(30)] + [(None, "no id", "a", 0, 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, taken_id int, times int")
    taken = {r.doc_id: (r.taken, r.size) for r in mixing.mix(frame).collect()}
    mixed = mixing.mixed_documents(frame)
    assert mixed.schema == frame.schema
    rows = Counter(map(tuple, mixed.collect()))
    assert set(rows) <= set(docs)
    assert all(rows[doc] == taken[doc[0]][0] / taken[doc[0]][1] for doc in docs if taken[doc[0]][0] % taken[doc[0]][1] == 0)
    for source in "abc":
        own = [doc for doc in docs if doc[2] == source]
        gap = sum(rows[doc] * taken[doc[0]][1] - taken[doc[0]][0] for doc in own)
        assert abs(gap) <= max(taken[doc[0]][1] for doc in own) / 2


def test_rows_that_share_an_id_are_taken_alike_in_any_row_order(spark):
    docs = [(i // 10, "w " * (i % 17), "ab"[i % 2]) for i in range(200)]
    results = []
    for rows in (docs, docs[::-1]):
        mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
        results.append(sorted(mixed))
    assert results[0] == results[1]
