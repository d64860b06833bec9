import random

import numpy as np
import pytest

from tally.llm import runs
from tally.llm.runs import Run, find_runs, periodic_runs


def plain_runs(words):
    """Every stretch by every period; of periods with the same stretch the smallest."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted(Run(a, b - a, p) for (a, b), p in found.items())


def repetitive(rng):
    """Words made up for the test: blocks repeated whole and in part, at random sizes."""
    words = []
    for _ in range(rng.randint(1, 6)):
        block = [rng.randint(0, rng.choice([1, 2, 50])) for _ in range(rng.choice([1, 2, 3, 7, 9, 16, 17, 33, 70]))]
        times = rng.choice([1, 2, 3.9, 4, 4.3, 7])
        words += (block * 8)[: int(len(block) * times)]
        words += [rng.randint(0, 2) for _ in range(rng.choice([0, 0, 5]))]
    return words


@pytest.mark.parametrize("direct", [1, 2, 8])
def test_all_runs_are_found(monkeypatch, direct):
    monkeypatch.setattr(runs, "DIRECT_PERIODS", direct)
    rng = random.Random(direct)
    for _ in range(300):
        words = repetitive(rng)
        assert find_runs(np.array(words)) == plain_runs(words), words


@pytest.mark.parametrize("at_a_time", [1, 100, 1 << 20])
def test_texts_searched_together_stay_apart(monkeypatch, at_a_time):
    monkeypatch.setattr(runs, "WORDS_AT_A_TIME", at_a_time)
    rng = random.Random(at_a_time)
    texts = [repetitive(rng) for _ in range(40)] + [[], [1] * 5, [1] * 6, []]
    found = list(runs.texts_with_runs([" ".join(map(str, words)).encode() for words in texts]))
    assert [r for _, r in found] == [plain_runs(words) for words in texts]
    for (words, its_runs), text in zip(found, texts, strict=True):
        dropped = {i for start, length, period in its_runs for i in range(start + period, start + length)}
        assert runs.said_once(words, its_runs).split() == [str(w).encode() for i, w in enumerate(text) if i not in dropped]


def test_odd_rows(spark):
    texts = [(1, None), (2, ""), (3, " \n"), (4, "a b " * 4), (4, "a b " * 4), (None, "é\x85 " * 6), (7, "no run here"), (8, "w " * 300_000)]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in texts], "doc_id long, text string, runs int, n_words int")
    docs = docs.union(docs.sparkSession.sql("SELECT 9L, CAST(X'ff20ff20ff20ff20ff20ff2062' AS STRING), 0, 0"))
    found = sorted(((r.doc_id or 0, r.n_words, r.strongest and tuple(r.strongest), len(r.text)) for r in periodic_runs(docs).collect()), key=repr)
    assert found == [
        (0, 6, (0, 6, 1), 2),
        (1, 0, None, 0),
        (2, 0, None, 0),
        (3, 0, None, 0),
        (4, 8, (0, 8, 2), 3),
        (4, 8, (0, 8, 2), 3),
        (7, 3, None, 11),
        (8, 300_000, (0, 300_000, 1), 1),
        (9, 7, (0, 6, 1), 3),
    ]
    assert periodic_runs(docs.limit(0)).collect() == []
