import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tally.llm import packing
from tally.llm.tokens import tokenizer_path


def expected_pieces(rows, capacity):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc_id, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start : start + capacity]
            yield doc_id, piece, start, len(part), zlib.crc32(part.tobytes())


def check_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for members in sequences.values():
        filled = 0
        for offset, length in sorted(members):
            assert offset == filled
            filled += length
        assert filled <= capacity
    return len(sequences)


def test_stored_documents_are_packed_whole_and_tightly(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = packing.pack_documents(spark, small_dir).collect()
    got = sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows)
    assert got == sorted(expected_pieces([(r.doc_id, r.text) for r in docs.collect()], 4096))
    used = check_sequences(rows, 4096)
    assert used <= -(-sum(r.length for r in rows) // 4096) + 1


@pytest.mark.parametrize("per_group", [2, 1000])
def test_odd_rows(spark, monkeypatch, per_group):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", per_group)
    texts = [(1, None), (1, None), (None, "a b c"), (2, ""), (3, "word " * 40), (4, "x"), (4, "x")]
    docs = spark.createDataFrame(
        [(i, t, 7, 8) for i, t in texts], "doc_id long, text string, length long, group long"
    )
    pieces = packing.land(packing.token_pieces(docs, capacity=8), "test")
    rows = packing.pack(pieces, capacity=8).collect()
    key = lambda r: (r[0] is None, *(x or 0 for x in r))
    got = sorted(((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows), key=key)
    assert got == sorted(expected_pieces(texts, 8), key=key)
    check_sequences(rows, 8)


def test_large_ids_beside_a_missing_one_stay_exact(spark):
    ids = [1152921504606846977, None, 2**63 - 1, -(2**53) - 1]
    docs = spark.createDataFrame([(i, "word") for i in ids], "doc_id long, text string")
    assert {r.doc_id for r in packing.pack_table(docs).collect()} == set(ids)


def test_an_empty_table_gives_no_pieces(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_table(empty).collect() == []


def test_sequences_hold_the_ids_of_their_documents(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "three"), (3, None)], "doc_id long, text string")
    (row,) = packing.packed_sequences(docs).collect()
    assert sorted(row.doc_ids) == [1, 2, 3] and row.ids.count(1) == 3 and row.ids[-1] == 1


def test_two_pieces_replace_the_smallest_when_they_fit_better():
    # greedy takes 6 and 3 and leaves 1; 2 + 2 fill the gap of 4
    sequences = best = packing.best_two_fit([6, 3, 2, 2], 10)
    assert sorted(map(sorted, best)) == [[0, 2, 3], [1]] and len(sequences) == 2


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_every_piece_is_packed_once_within_capacity(lengths):
    sequences = packing.best_two_fit(lengths, 30)
    assert sorted(i for s in sequences for i in s) == list(range(len(lengths)))
    assert all(0 < sum(lengths[i] for i in s) <= 30 for s in sequences)
    assert len(sequences) <= 2 * -(-sum(lengths) // 30)
