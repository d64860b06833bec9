"""Document fingerprints that stay alike under edits, by a randomised edit embedding.

A walk reads a text character by character and repeats each one a random number of times.  How often
depends on the character and on how far the walk has come, the same for all texts.  Two texts that differ
by an insertion walk apart there and soon fall in step again, so few edits leave most of what the
walks wrote equal, place by place.  A fingerprint samples these places; texts whose samples agree in one
band of places or more are then compared in all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Walks that read each text.  Now and then one does not fall in step again; two rarely fail together.
WALKS = 2

#: Samples of a walk: up to so many, and at least half of them if the text is long enough.
SAMPLES = 128

#: Places that make a band, and how many bands there are.
BAND_SIZE, BANDS = 3, 64

#: Kinds of characters that the walks tell apart, and steps after which their random choices begin again.
#: Both are powers of two.
KINDS, CHOICES = 32, 256

#: Characters that are walked over together, unless one text has more.
CHARS_AT_A_TIME = 1 << 24

#: Once so few texts are left, each is walked on its own.
FEW_TEXTS = 24

SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def repeats_of_pairs(random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """How many steps a walk stays on each kind of character, from each choice on; and on each pair of kinds."""
    one = np.empty((KINDS, CHOICES), np.int32)
    for row in one:
        leaves = np.flatnonzero(np.append(random.random(CHOICES - 1) < 0.5, True))
        row[:] = leaves[np.searchsorted(leaves, np.arange(CHOICES))] - np.arange(CHOICES) + 1
    after = (np.arange(CHOICES) + one) & (CHOICES - 1)
    return one, (one[:, None, :] + one[:, after].transpose(1, 0, 2)).ravel()


_random = np.random.Generator(np.random.PCG64(7))  # the same for all texts, now and later
REPEATS = [repeats_of_pairs(_random) for _ in range(WALKS)]
BAND_PLACES = np.array([_random.choice(SAMPLES // 2, BAND_SIZE, replace=False) for _ in range(BANDS)])


def characters(text: bytes) -> np.ndarray:
    """A UTF-8 text as numbers below 256, one per character; some rare ones share theirs.

    A text with an odd number of characters gets a space at its end, so that all come in pairs.
    """
    points = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    found = ((points ^ (points >> 8)) & 255).astype(np.uint8)
    return np.append(found, np.uint8(32)) if len(found) % 2 else found


def walk(texts: list[np.ndarray], pair_repeats: np.ndarray) -> list[np.ndarray]:
    """For each text the step at which a walk leaves each pair of its characters.

    Texts come longest first and are walked over side by side.
    """
    lengths = np.array([len(text) // 2 for text in texts])
    first = np.cumsum(lengths) - lengths
    kinds = (np.concatenate(texts) & (KINDS - 1)).astype(np.int32)
    rows = (kinds[::2] * KINDS + kinds[1::2]) * CHOICES
    steps = np.empty(len(rows), np.int32)
    state = np.zeros(len(texts), np.int32)
    together = int(lengths[FEW_TEXTS]) if len(texts) > FEW_TEXTS else 0
    active = np.searchsorted(-lengths, -np.arange(together), side="left").tolist()
    for at, n in enumerate(active):
        here, now = first[:n] + at, state[:n]
        now += pair_repeats[rows[here] + (now & (CHOICES - 1))]
        steps[here] = now
    if lengths[0] > together:
        repeats = pair_repeats.tolist()
        for text, length in enumerate(lengths[:FEW_TEXTS].tolist()):
            step, places, left = int(state[text]), slice(first[text] + together, first[text] + length), []
            for row in rows[places].tolist():
                step += repeats[row + (step & (CHOICES - 1))]
                left.append(step)
            steps[places] = left
    return np.split(steps, first[1:])


def sampled(text: np.ndarray, steps: np.ndarray, repeats: np.ndarray) -> str:
    """What a walk wrote at evenly spaced steps, after the spacing as a power of two."""
    total = int(steps[-1]) if len(steps) else 0
    scale = max(0, (total - 1).bit_length() - (SAMPLES.bit_length() - 1)) if total else 0
    at = np.arange(0, total, 1 << scale)
    pairs = np.searchsorted(steps, at, side="right")
    entered = np.where(pairs > 0, steps[pairs - 1], 0) if total else at
    second = at >= entered + repeats[text[2 * pairs] & (KINDS - 1), entered & (CHOICES - 1)]
    return SYMBOLS[scale] + "".join(map(SYMBOLS.__getitem__, (text[2 * pairs + second] & 63).tolist()))


def fingerprint_texts(texts: list[bytes]) -> list[str]:
    """A fingerprint per text: the samples of each walk, separated by spaces."""
    found = [""] * len(texts)
    group: list[tuple[int, np.ndarray]] = []
    held = 0
    for number, text in enumerate(texts, 1):
        group.append((number - 1, characters(text)))
        held += len(group[-1][1])
        if held >= CHARS_AT_A_TIME or number == len(texts):
            group.sort(key=lambda member: -len(member[1]))
            places, members = zip(*group, strict=True)
            walks = [
                map(sampled, members, walk(list(members), of_pairs), [repeats] * len(members)) for repeats, of_pairs in REPEATS
            ]
            for place, samples in zip(places, zip(*walks, strict=True), strict=True):
                found[place] = " ".join(samples)
            group, held = [], 0
    return found


def agreement(one: str, other: str) -> float:
    """The share of samples in which one walk over two texts agrees, or 0 if no band does."""
    scale = max(SYMBOLS.index(one[0]), SYMBOLS.index(other[0]))
    samples = np.zeros((2, SAMPLES), np.uint8)  # 0 where a text has ended
    longest = 0
    for row, text in zip(samples, (one, other), strict=True):
        spaced = text[1 :: 1 << (scale - SYMBOLS.index(text[0]))].encode()
        row[: len(spaced)] = np.frombuffer(spaced, np.uint8)
        longest = max(longest, len(spaced))
    agree = samples[0] == samples[1]
    return float(agree[:longest].mean()) if agree[BAND_PLACES].all(axis=1).any() else 0.0


def likeness_of(one: str, other: str) -> float:
    """How alike two fingerprints are by the walk that agrees more."""
    return 1.0 if one == other else max(map(agreement, one.split(), other.split()))


def fingerprint_series(texts: pd.Series) -> pd.Series:
    return pd.Series(fingerprint_texts(texts.tolist()), dtype=object)


def likeness_series(ones: pd.Series, others: pd.Series) -> pd.Series:
    pairs = zip(ones, others, strict=True)
    return pd.Series([None if one is None or other is None else likeness_of(one, other) for one, other in pairs], dtype=float)


def fingerprint(text: str) -> Column:
    """The fingerprint of a whole text; a NULL text counts as empty.  Equal texts have equal ones."""
    return F.pandas_udf(fingerprint_series, "string")(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def likeness(one: str | Column, other: str | Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 for equal ones; NULL if one is missing.

    It falls with the share of the text that differs.  Unrelated texts have 0, or about 0.1 at most.
    """
    return F.pandas_udf(likeness_series, "double")(one, other)
