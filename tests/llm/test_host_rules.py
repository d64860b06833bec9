import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tally.llm import host_rules


def plain_measures(text):
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    times = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {j for i in range(len(words) - 2) if times[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    repeats = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines), repeats, len(covered)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab é#*\n\t\x85", max_size=60))
def test_measures_equal_a_plain_count(text):
    assert host_rules.measure(text.encode()) == plain_measures(text)


def test_stored_documents(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = host_rules.judge_documents(spark, small_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        assert tuple(r[name] for name in host_rules.MEASURES) == plain_measures(docs[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def good(i):
    return " ".join(f"word{i}x{j}" for j in range(60))


def test_a_bad_host_loses_its_good_documents_and_a_small_one_gets_the_benefit_of_the_doubt(spark):
    rows = [(i, good(i), "good") for i in range(40)]
    rows += [(100 + i, good(i) + " ###" * 30, "bad") for i in range(39)] + [(199, good(1), "bad")]
    rows += [(200 + h * 40 + i, good(i), f"host{h}") for h in range(12) for i in range(30)]
    rows += [(900, good(1) + " ###" * 30, "tiny"), (901, None, None), (902, good(2), None), (902, good(2), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string")
    kept = {r.doc_id: r.kept for r in host_rules.judge(docs, host="site").collect()}
    assert not any(kept[i] for i in range(100, 139)) and not kept[199]
    assert all(kept[i] for i in range(40)) and kept[900] and kept[902] and not kept[901]


def test_text_that_is_not_utf_8(spark):
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'61ff2062' AS STRING) AS text, 'a' AS source")
    assert [(r.n_words, r.word_chars) for r in host_rules.judge(docs).collect()] == [(2, 3)]


def test_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert host_rules.judge(empty).collect() == []
