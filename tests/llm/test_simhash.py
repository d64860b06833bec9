import random
import re

import pytest
import xxhash

from tally.llm import simhash
from tally.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    """The smallest node that each reaches, by following links one by one."""
    found = {}
    for start in sorted(nodes):
        queue = [] if start in found else [start]
        for node in queue:
            if node not in found:
                found[node] = start
                queue += [other for other in nodes if other not in found and linked(node, other)]
    return found


def check(rows, texts):
    prints = {doc_id: plain_fingerprint(text) for doc_id, text in texts}
    least = components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = sorted((r.doc_id, r.fingerprint, r.component_id) for r in rows)
    assert got == sorted((i, f"{prints[i]:016x}", least[i]) for i, _ in texts)


def test_stored_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    check(simhash.link_near_copies(spark, small_dir).collect(), [tuple(r) for r in docs.collect()])


def test_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "one two"), (7, "É é\x85x a\x0bb"), (8, "w " * 150_000)]
    check(simhash.near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect(), texts)


def test_long_texts_count_every_shingle():
    random.seed(1)
    text = " ".join(random.choice("abcdefgh") for _ in range(70_000))
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


@pytest.mark.parametrize("limit", [1, 5, 200])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "PAIRWISE_LIMIT", limit)
    random.seed(limit)
    prints = set()
    for _ in range(6):  # chains of fingerprints that drift apart, and some far from all others
        one = random.getrandbits(64)
        for _ in range(25):
            one ^= sum(1 << b for b in random.sample(range(64), random.choice([1, 2, 2, 3])))
            prints.add(one)
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    links = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    rows = links.collect()
    assert all((signed[a] ^ signed[b]).bit_count() <= 2 for a, b in rows)
    found = {r.node: r.component for r in connected_components(links.toDF("node", "other")).collect()}
    expected = components(signed, lambda a, b: (signed[a] ^ signed[b]).bit_count() <= 2)
    assert {p: found.get(p, p) for p in signed} == expected


def test_one_document_of_each_component_stays(spark):
    docs = spark.createDataFrame(
        [(2, "same text here now", "a"), (1, "Same text here now", "b"), (3, None, "c"), (None, "alone at last", None)],
        "doc_id long, text string, fingerprint string",
    )
    kept = simhash.without_near_copies(docs)
    assert kept.schema == docs.schema
    assert sorted(r.fingerprint or "" for r in kept.collect()) == ["", "b", "c"]


def test_an_empty_table(spark):
    assert simhash.near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(300).selectExpr("id AS node", "id + 1 AS other")
    rows = connected_components(chain.union(spark.createDataFrame([(900, 900), (1000, 1001)], "node long, other long")))
    found = {r.node: r.component for r in rows.collect()}
    assert found == {i: 0 for i in range(1, 301)} | {1001: 1000}
