import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tally.llm import edit_prints
from tally.llm.edit_prints import fingerprint, fingerprint_texts, likeness, likeness_of


def plain_samples(text, repeats):
    """The whole embedding written out character by character, then sampled."""
    kinds = [(ord(c) ^ ord(c) >> 8) & 255 for c in text]
    written = []
    for kind in kinds + [32] * (len(kinds) % 2):
        written += [kind] * int(repeats[kind % 32, len(written) % 256])
    scale = 0
    while len(written) > 128 << scale:
        scale += 1
    return edit_prints.SYMBOLS[scale] + "".join(edit_prints.SYMBOLS[kind % 64] for kind in written[:: 1 << scale])


def some_text(rng, n):
    return "".join(rng.choice("etaoin shrdlu éß漢,.") for _ in range(n))


@pytest.mark.parametrize("few, at_a_time", [(0, 1), (3, 500), (24, 1 << 24)])
def test_against_the_whole_embedding(monkeypatch, few, at_a_time):
    monkeypatch.setattr(edit_prints, "FEW_TEXTS", few)
    monkeypatch.setattr(edit_prints, "CHARS_AT_A_TIME", at_a_time)
    rng = random.Random(few)
    texts = ["", "a", "ab", *(some_text(rng, rng.randint(1, 900)) for _ in range(40))]
    expected = [" ".join(plain_samples(text, repeats) for repeats, _ in edit_prints.REPEATS) for text in texts]
    assert fingerprint_texts([text.encode() for text in texts]) == expected


def test_likeness_falls_with_edits():
    rng = random.Random(5)
    texts = [some_text(rng, rng.randint(500, 5000)) for _ in range(60)]
    prints = fingerprint_texts([text.encode() for text in texts])

    def compared(change):
        return [likeness_of(a, b) for a, b in zip(prints, fingerprint_texts([change(t).encode() for t in texts]), strict=True)]

    assert np.median(compared(lambda t: t[:100] + "x" + t[101:300] + t[303:])) > 0.9
    halves = compared(lambda t: t[: len(t) // 2] + some_text(rng, len(t) // 2))
    assert min(halves) > 0.4 and max(halves) < 0.75
    assert max(compared(lambda t: some_text(rng, len(t)))) < 0.35
    assert min(compared(lambda t: t)) == 1


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a"), (4, "w " * 200_000), (4, "w " * 200_000), (None, "漢字")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(spark.sql("SELECT 9L, CAST(X'ff20fe' AS STRING)"))
    pairs = docs.select("doc_id", fingerprint("text").alias("own"), F.lit("A A").alias("empty"))
    found = {r.doc_id: r.near for r in pairs.select("doc_id", likeness("own", "empty").alias("near")).collect()}
    assert found == {1: 1, 2: 1, 3: 0, 4: 0, None: 0, 9: 0}
    assert pairs.select(likeness("own", F.lit(None).cast("string"))).first()[0] is None
    assert pairs.limit(0).collect() == []
