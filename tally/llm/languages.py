"""Languages of texts and of their parts, learned from labelled documents.

Each word gets a score per language from its letter sequences; the script it is written in leaves
only the languages that use that script.  A Viterbi pass with a penalty for changing the language
then labels spans of the text, so a few foreign words do not break a span and a longer quotation
does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat
from string import digits, punctuation
from unicodedata import category, name

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.corpus import documents

UNKNOWN = "und"

#: Documents per language that the letter statistics are taken from, about.
SAMPLE_DOCS = 400

#: Log-probability that a change of language must gain.
SWITCH_PENALTY = 12.0

#: A script counts as a language's own from this share of its letters on.
SCRIPT_SHARE = 0.05

GRAM_SIZES = (1, 2, 3)

#: Words whose scores a process remembers, words that it labels at a time, and new ones scored at a time.
MAX_WORDS = 500_000
WORDS_AT_A_TIME = 1_000_000
NEW_WORDS_AT_A_TIME = 50_000


def grams(word: str) -> list[str]:
    """A word's letter sequences of each size, with its edges marked."""
    marked = f"^{word}$"
    return [marked[i : i + n] for n in GRAM_SIZES for i in range(n == 1, len(marked) - n + 1 - (n == 1))]


def letters_only(word: str) -> str:
    """The letters of a word, with the vowel signs and accents that belong to them."""
    word = word.strip(digits + punctuation)
    return word if word.isalpha() else "".join(c for c in word if c.isalpha() or (c > "\x7f" and category(c)[0] == "M"))


@lru_cache(maxsize=1 << 16)
def script_of_letter(letter: str) -> str:
    """The first word of the letter's Unicode name, such as LATIN, CYRILLIC, TELUGU or CJK."""
    return name(letter, "").partition(" ")[0]


class LanguageModel:
    """Scores of words per language, from how often each language has each letter sequence."""

    def __init__(self, counts: dict[tuple[str, str], int]):
        self.languages = sorted({language for language, _ in counts})
        place = {language: i for i, language in enumerate(self.languages)}
        grams = {gram: i for i, gram in enumerate(sorted({gram for _, gram in counts}))}
        table = np.full((len(grams) + 1, len(self.languages)), 0.5)  # the last row is for unseen ones
        for (language, gram), n in counts.items():
            table[grams[gram], place[language]] += n
        sizes = np.array([len(gram) for gram in grams] + [0])
        self.logs = np.zeros_like(table)
        for size in GRAM_SIZES:
            rows = sizes == size
            self.logs[rows] = np.log(table[rows] / table[rows].sum(axis=0))
        self.logs -= self.logs.max(axis=1, keepdims=True) if self.languages else 0.0
        self.logs = self.logs.astype(np.float32)
        letters: dict[str, np.ndarray] = {}
        for gram, row in grams.items():
            if len(gram) == 1:
                script = script_of(gram)
                letters[script] = letters.get(script, 0.0) + table[row] - 0.5
        total = np.maximum(1.0, sum(letters.values()))
        self.scripts = {script: i for i, script in enumerate(letters)}
        self.users = np.zeros((len(letters) + 1, len(self.languages)), bool)  # the last row is for other scripts
        for script, n in letters.items():
            self.users[self.scripts[script]] = n / total >= SCRIPT_SHARE
        self.alphabet = {letter: i for i, letter in enumerate(sorted({"^", "$"}.union(*grams)), 1)}
        self.numbers = pa.array([self.number(gram) for gram in grams], pa.int64())
        self.forget()

    def forget(self) -> None:
        """Start with no words known; word 0 stands for all that have no letters."""
        self.words: dict[str, int] = {}
        self.scores = np.zeros((1, len(self.languages)), np.float32)
        self.weights = np.zeros(1, np.int64)  # letters that a word's language is known by
        self.letters = np.zeros(1, np.int64)

    def number(self, gram: str) -> int:
        """A number for a letter sequence, with a digit for each letter."""
        number = 0
        for letter in gram:
            number = number * (len(self.alphabet) + 2) + self.alphabet[letter]
        return number

    def gram_rows(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The table's rows for the ``grams`` of each word, one word after the other, and where each word starts."""
        text = "".join([f"^{word}$" for word in words])
        other = len(self.alphabet) + 1  # any letter that was never seen
        letters = np.fromiter(map(self.alphabet.get, text, repeat(other)), np.int64, len(text))
        word = np.repeat(np.arange(len(words)), [len(word) + 2 for word in words])
        inner = (letters != self.alphabet["^"]) & (letters != self.alphabet["$"])
        numbers, owners = [letters[inner]], [word[inner]]
        longer = letters
        for size in GRAM_SIZES[1:]:
            longer = longer[:-1] * (other + 1) + letters[size - 1 :]
            inside = word[: len(longer)] == word[size - 1 :]
            numbers.append(longer[inside])
            owners.append(word[: len(longer)][inside])
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        rows = pc.index_in(pa.array(np.concatenate(numbers)[order]), value_set=self.numbers)
        return rows.fill_null(len(self.numbers)).to_numpy(), np.searchsorted(owner[order], np.arange(len(words)))

    def learn(self, words: list[str]) -> None:
        """Score new words, all at once; those with the same letters are scored as one."""
        plain = [letters_only(word) for word in words]
        place = {letters: i for i, letters in enumerate(dict.fromkeys(plain), len(self.weights))}
        self.words.update(zip(words, map(place.__getitem__, plain), strict=True))
        rows, starts = self.gram_rows(list(place))
        allowed = self.users[[self.scripts.get(script_of(letters), -1) for letters in place]]
        letters = np.array([len(letters) for letters in place])
        weights = letters * allowed.any(axis=1)
        scores = np.add.reduceat(self.logs[rows], starts, axis=0)
        lowest = scores.min(axis=1, keepdims=True, initial=0) - SWITCH_PENALTY
        scores = np.where(weights[:, None] > 0, np.where(allowed, scores, lowest), 0).astype(np.float32)
        self.scores = np.concatenate([self.scores, scores])
        self.weights = np.concatenate([self.weights, weights])
        self.letters = np.concatenate([self.letters, letters])

    def places(self, texts: list[str]) -> list[np.ndarray]:
        """Each text as places of its words in the score table."""
        if len(self.words) > MAX_WORDS:
            self.forget()
        split = [text.lower().split() for text in texts]
        new = sorted(set(chain.from_iterable(split)).difference(self.words))
        for start in range(0, len(new), NEW_WORDS_AT_A_TIME):
            self.learn(new[start : start + NEW_WORDS_AT_A_TIME])
        return [np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)) for words in split]


def script_of(word: str) -> str | None:
    """The script of most of a word's letters; the first of equals."""
    if word.isascii():
        return "LATIN" if word else None
    return Counter(map(script_of_letter, word)).most_common(1)[0][0]


def best_path(scores: np.ndarray, lengths: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The best language of every word of many texts, which are advanced word by word side by side.

    ``scores`` holds the texts' words one text after the other, and ``lengths`` falls from text to text.
    """
    n_words, n_languages = scores.shape
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    stays = np.empty((n_words, n_languages), bool)
    leader = np.empty(n_words, np.int64)
    value = np.zeros((len(lengths), n_languages), np.float32)
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    for step, n in enumerate(active):
        rows = first[:n] + step
        now = value[:n]
        best = now.argmax(axis=1)
        switch = now[np.arange(n), best] - penalty
        leader[rows] = best
        stays[rows] = now >= switch[:, None]
        value[:n] = np.maximum(now, switch[:, None]) + scores[rows]
    labels = np.empty(n_words, np.int64)
    state = value.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        rows = first[:n] + step
        labels[rows] = state[:n]
        state[:n] = np.where(stays[rows, state[:n]], state[:n], leader[rows])
    return labels


def label_texts(model: LanguageModel, texts: list[str]) -> list[dict]:
    """The language, its share of the letters and the spans of each text."""
    found = [{"lang_pred": UNKNOWN, "score": 0.0, "spans": []} for _ in texts]
    if not model.languages:
        return found
    places = model.places(texts)
    order = sorted(range(len(texts)), key=lambda i: -len(places[i]))
    words = np.concatenate([places[i] for i in order]) if order else np.empty(0, np.int64)
    lengths = np.array([len(places[i]) for i in order], np.int64)
    labels = best_path(model.scores[words], lengths)
    stop = 0
    for i, length in zip(order, lengths.tolist(), strict=True):
        start, stop = stop, stop + length
        letters = int(model.letters[places[i]].sum())
        if not letters:
            continue
        own = labels[start:stop]
        shares = np.bincount(own, model.weights[places[i]], len(model.languages))
        edges = [0, *(np.flatnonzero(np.diff(own)) + 1).tolist(), length]
        found[i] = {
            "lang_pred": model.languages[int(shares.argmax())],
            "score": float(shares.max() / letters),
            "spans": [
                {"lang": model.languages[own[a]], "first_word": a, "end_word": b} for a, b in zip(edges, edges[1:])
            ],
        }
    return found


def learn_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from the texts and languages of ``labelled`` (doc_id, text, lang).

    Letter sequences are counted in a sample of about ``sample_docs`` documents of each language,
    chosen by a hash of their ids; a language with fewer documents gives all of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[tuple[str, str]] = Counter()
            for language, text in zip(*(batch.column(n).to_pylist() for n in ("lang", "text")), strict=True):
                for word, n in Counter(text.decode("utf-8", "replace").lower().split()).items():
                    for gram in grams(plain) if (plain := letters_only(word)) else ():
                        counts[language, gram] += n
            rows = [(language, gram, n) for (language, gram), n in counts.items()]
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            types = (pa.string(), pa.string(), pa.int64())
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["lang", "gram", "n"])

    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    chosen = F.lit(False)
    for language, n in labelled.groupBy("lang").count().collect():
        drawn = F.pmod(F.xxhash64("doc_id"), F.lit(n)) < sample_docs
        chosen = chosen | ((F.col("lang") == language) & drawn)
    counted = labelled.where(chosen).select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(count, "lang string, gram string, n long")
    sums = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return LanguageModel(dict(zip(zip(sums["lang"], sums["gram"], strict=True), sums["n"], strict=True)))


def identify(docs: DataFrame, model: LanguageModel, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``columns`` of ``docs`` with lang_pred, score and spans of each whole text.

    ``score`` is the share of the text's letters in spans of the predicted language, counting only
    scripts that a learned language uses.  A text that is NULL or has no letters is ``und`` with score
    0.  Spans are counted in words.  Bytes that are not UTF-8 are read as characters that are no letters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(text or b"").decode("utf-8", "replace") for text in batch.column("text").to_pylist()]
            found, start, held = [], 0, 0
            for stop, text in enumerate(texts, 1):
                held += len(text) // 4
                if held > WORDS_AT_A_TIME or stop == len(texts):
                    found += label_texts(shared.value, texts[start:stop])
                    start, held = stop, 0
            results = [pa.array([row[name] for row in found], kind) for name, kind in kinds.items()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), *results], names=[*columns, *kinds])

    span = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64())])
    kinds = {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(span)}
    span_type = T.StructType().add("lang", "string").add("first_word", "long").add("end_word", "long")
    schema = T.StructType([docs.schema[name] for name in columns]).add("lang_pred", "string").add("score", "double")
    return docs.select(*columns, F.col("text").cast("binary").alias("text")).mapInArrow(label, schema.add("spans", T.ArrayType(span_type)))


def held_out() -> F.Column:
    """Every third document, by its id: never learned from, so accuracy can be measured on it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def with_known_language(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents of ``docs`` that have letters and one language in at least ``min_score`` of them.

    Languages are learned from the labelled documents among them.  Without any, no language is known and
    no document stays.
    """
    model = learn_languages(docs.where(~held_out()))
    found = identify(docs.select(F.struct("*").alias("row"), "text"), model, columns=("row",))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)).select("row.*")


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the stored documents that are not held out, and predict the language of all of them."""
    docs = documents(spark, data_dir)
    found = identify(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
