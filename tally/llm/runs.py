"""Periodic runs: stretches of a text that say the same words again and again.

Short periods are found by comparing the text with itself a few words on.  Longer ones are found by
minimizers on several scales.  A scale hashes sequences of words as long as its longest period and marks
the least hash of every window.  Inside a run the text, and so its marks, repeat after one period; so two
marks with equal hashes that far apart are the seed of a run, which is then extended word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Run(NamedTuple):
    """``length`` words from word number ``start`` on, of which those ``period`` apart are equal."""

    start: int
    length: int
    period: int


#: A run repeats its period this often, and has so many words at least.
MIN_TIMES = 4
MIN_WORDS = 6

#: Periods that are searched for directly; a power of two.
DIRECT_PERIODS = 8

#: Words that are searched at a time, unless one text has more.
WORDS_AT_A_TIME = 1 << 20


def is_long_enough(length: np.ndarray | int, period: np.ndarray | int) -> np.ndarray | bool:
    return length >= np.maximum(MIN_WORDS, MIN_TIMES * period)


def mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each number."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def over_windows(values: np.ndarray, size: int, choose: Callable) -> np.ndarray:
    """``choose`` applied to every window of ``size`` values, a power of two."""
    step = 1
    while step < size:
        values = choose(values[:-step], values[step:])
        step *= 2
    return values


def minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """The places of hashes that are the least of some window of ``window`` neighbours, ties included."""
    least = over_windows(hashes, window, np.minimum)
    greatest_least = over_windows(np.pad(least, window - 1), window, np.maximum)
    return np.flatnonzero(greatest_least == hashes)


def matching_words(left: np.ndarray, right: np.ndarray) -> int:
    """How many pairs are equal before the first that is not; looks at ever longer blocks."""
    at, block = 0, 64
    while at < len(left):
        differs = left[at : at + block] != right[at : at + block]
        if differs.any():
            return at + int(differs.argmax())
        at += block
        block *= 2
    return len(left)


def seeds(words: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """Where a run with a period above ``DIRECT_PERIODS`` may be: period, place and words known to match.

    On the scale ``size`` the periods are above half of it and up to all of it.  No sequence of ``size``
    words occurs twice within one period of a run, so its next occurrence is one period on.
    """
    hashes, size = mixed(words.astype(np.uint64)), 1
    while MIN_TIMES * (size + 1) <= longest:  # the next scale's shortest period is size + 1
        hashes, size = mixed(hashes[:-size] * np.uint64(3) + hashes[size:]), 2 * size
        if size <= DIRECT_PERIODS:
            continue
        marks = minimizers(hashes, size // 2)
        marks = marks[np.argsort(hashes[marks], kind="stable")]
        period = np.diff(marks)
        found = (hashes[marks[1:]] == hashes[marks[:-1]]) & (period > size // 2) & (period <= size)
        places, periods = marks[:-1][found], period[found]
        for at in np.lexsort((places, periods)).tolist():
            yield int(periods[at]), int(places[at]), size


def find_runs(words: np.ndarray, longest: int | None = None) -> list[Run]:
    """All runs of a text given as word numbers, by start and then by period.

    ``longest`` bounds the length of a run where ``words`` holds many texts, with a number of its own
    between any two of them.
    """
    longest = longest or len(words)
    periods: dict[tuple[int, int], int] = {}  # a stretch also has all multiples of its period
    for period in range(1, min(DIRECT_PERIODS, longest // MIN_TIMES) + 1):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        edges = np.flatnonzero(np.diff(same))
        starts, ends = edges[::2], edges[1::2] + period
        for at in np.flatnonzero(is_long_enough(ends - starts, period)).tolist():
            periods.setdefault((int(starts[at]), int(ends[at])), period)
    last_period = searched = 0
    for period, place, known in seeds(words, longest):
        if period == last_period and place < searched:
            continue  # in the stretch that the seed before led to
        after = place + known
        start = place - matching_words(words[:place][::-1], words[period : place + period][::-1])
        end = after + matching_words(words[after:-period], words[after + period :]) + period
        last_period, searched = period, end - period
        if is_long_enough(end - start, period):
            periods.setdefault((start, end), period)
    return sorted(Run(start, end - start, period) for (start, end), period in periods.items())


def texts_with_runs(texts: list[bytes]) -> Iterator[tuple[list[bytes], list[Run]]]:
    """The words and the runs of each text; texts are searched many at a time."""
    start = 0
    split: list[list[bytes]] = []
    held = 0
    for stop, text in enumerate(texts, 1):
        split.append(text.split())
        held += len(split[-1]) + 1
        if held < WORDS_AT_A_TIME and stop < len(texts):
            continue
        numbers: dict[bytes, int] = {}
        flat = np.empty(held, np.int64)
        first = np.cumsum([0, *(len(words) + 1 for words in split)])
        for number, (words, at) in enumerate(zip(split, first.tolist())):
            flat[at : at + len(words)] = np.fromiter(map(numbers.setdefault, words, count(len(flat) + at)), np.int64, len(words))
            flat[at + len(words)] = number  # occurs once, so no run goes on into the next text
        runs: list[list[Run]] = [[] for _ in split]
        for run in find_runs(flat, max(map(len, split))):
            owner = int(np.searchsorted(first, run.start, side="right")) - 1
            runs[owner].append(run._replace(start=run.start - int(first[owner])))
        yield from zip(split, runs, strict=True)
        split, held = [], 0


def said_once(words: list[bytes], runs: list[Run]) -> bytes:
    """The text without what its runs repeat: of each run, only the first period stays."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words if not runs else [word for word, stays in zip(words, kept.tolist(), strict=True) if stays])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs in each whole text of ``docs`` (doc_id, text).

    A run has the smallest period that fits it, repeats it ``MIN_TIMES`` times or more, and is as long as
    it can be.  Returns doc_id, n_words, runs (by start, then period), strongest (the run that repeats
    most, the first of equals) and text without the repetitions, its words joined by single spaces.  A
    NULL text has no words.
    """
    names = ["doc_id", "n_words", "runs", "strongest", "text"]
    run = pa.struct([(name, pa.int64()) for name in Run._fields])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, strongest, texts = [], [], [], []
            for words, runs in texts_with_runs([text or b"" for text in batch.column("text").to_pylist()]):
                best = max(runs, key=lambda r: (Fraction(r.length, r.period), -r.start, -r.period), default=None)
                sizes.append(len(words))
                found.append([r._asdict() for r in runs])
                strongest.append(best and best._asdict())
                texts.append(said_once(words, runs))
            columns = zip((sizes, found, strongest, texts), (pa.int64(), pa.list_(run), run, pa.binary()), strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in columns)], names=names)

    run_type = T.StructType([T.StructField(name, T.LongType()) for name in Run._fields])
    schema = T.StructType([docs.schema["doc_id"]]).add("n_words", "long").add("runs", T.ArrayType(run_type))
    schema = schema.add("strongest", run_type).add("text", "binary")
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(search, schema)
    return found.withColumn("text", F.col("text").cast("string"))
