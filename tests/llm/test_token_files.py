import gzip

import numpy as np
import pytest

from tally.llm.token_files import count_document_tokens, document_lengths, ends_in_parts, write_token_files
from tally.llm.tokens import WordEncoder, tokenizer_path


def lengths_of(texts):
    encoder = WordEncoder(tokenizer_path(), "H", special_text=False)
    return sorted(len(encoder.encode((t or "").encode())) // 2 for t in texts)


def test_counts_equal_those_of_the_texts(spark, small_dir):
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    rows = count_document_tokens(spark, small_dir).collect()
    assert sorted(r.n_tokens for r in rows) == lengths_of(texts)
    assert all(r.ended for r in rows) and len({(r.shard, r.document) for r in rows}) == len(texts)


@pytest.mark.parametrize("block", [1, 2, 3, 7, 1000])
def test_documents_run_across_blocks(spark, out, block):
    texts = ["one two three four", None, "", "five <|endoftext|> six", "word " * 30, None]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, file int").coalesce(1)
    write_token_files(docs, out + "/tokens")
    rows = sorted(document_lengths(spark, out + "/tokens", block_tokens=block).collect(), key=lambda r: r.document)
    assert sorted(r.n_tokens for r in rows) == lengths_of(texts)
    assert [r.document for r in rows] == list(range(len(texts)))
    assert [r.start for r in rows[1:]] == [r.start + r.n_tokens + 1 for r in rows[:-1]]


@pytest.mark.parametrize("block", [1, 2, 5])
@pytest.mark.parametrize("packed", [False, True])
def test_files_of_other_writers(spark, tmp_path, block, packed):
    ids = [[9, 5, 6, 9, 9, 7], [], [9], [4, 4]]  # 9 ends a document
    for number, file in enumerate(ids):
        content = np.array(file, "<u2").tobytes()
        if packed:  # several gzip members, as appending gives
            content = b"".join(gzip.compress(content[i : i + 3]) for i in range(0, len(content), 3))
        (tmp_path / f"{number}.bin").write_bytes(content)
    rows = document_lengths(spark, str(tmp_path), end_id=9, block_tokens=block).collect()
    assert sorted((r.file.rpartition("/")[2], r.document, r.start, r.n_tokens, r.ended) for r in rows) == [
        ("0.bin", 0, 0, 0, True),
        ("0.bin", 1, 1, 2, True),
        ("0.bin", 2, 4, 0, True),
        ("0.bin", 3, 5, 1, False),
        ("2.bin", 0, 0, 0, True),
        ("3.bin", 0, 0, 2, False),
    ]


@pytest.mark.parametrize("end_id", [9, 0x0909, 0x09BF, 49407])
def test_large_plain_files_are_shared_between_tasks(spark, tmp_path, end_id):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 101)
    some = np.random.default_rng(0).choice([end_id, 9, 0x0909, 0xC0C0, 0xFFFF, 0xFFC0, 300], 500)
    files = [some, np.append(some[::-1], 300), [0xBBEF, 0x09BF, end_id, 7], [end_id] * 70, [300] * 70]
    for number, ids in enumerate(files):
        (tmp_path / f"{number} [a].bin").write_bytes(np.array(ids, "<u2").tobytes())
    (tmp_path / "packed.bin.gz").write_bytes(gzip.compress(np.array(some, "<u2").tobytes()))
    whole = document_lengths(session, str(tmp_path), end_id)
    shared = document_lengths(session, str(tmp_path), end_id, whole_file_bytes=0)
    assert sorted(shared.collect()) == sorted(whole.collect())
    parts = ends_in_parts(session, str(tmp_path), end_id, limit=0).where("file LIKE '%/0 [a].bin'")
    assert parts.count() >= 9


@pytest.mark.parametrize("whole_file_bytes", [0, 1000])
def test_equal_names_in_two_folders_are_two_files(spark, tmp_path, whole_file_bytes):
    for year, ids in ((1, [5, 9, 5, 5, 9]), (2, [5, 5, 5, 9])):
        (tmp_path / f"year={year}").mkdir()
        (tmp_path / f"year={year}" / "x.bin").write_bytes(np.array(ids, "<u2").tobytes())
    rows = document_lengths(spark, str(tmp_path), end_id=9, whole_file_bytes=whole_file_bytes).collect()
    assert sorted((r.file.split("/")[-2], r.start, r.n_tokens) for r in rows) == [("year=1", 0, 1), ("year=1", 2, 2), ("year=2", 0, 3)]


def test_an_empty_table_gives_no_documents(spark, out):
    write_token_files(spark.createDataFrame([], "text string"), out + "/tokens")
    assert document_lengths(spark, out + "/tokens").collect() == []
