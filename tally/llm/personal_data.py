"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words set a score."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.llm.corpus import documents


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    kind: str
    start: int
    end: int
    score: float


#: Kinds whose spans always stand; their score says how sure they are.
BASE_KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
TAX_NUMBER = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Start score of each kind, words near a span that speak for it, and words before it that speak against it.
CONTEXT = {
    "email": (0.9, re.compile(r"mail|contact|kontakt|correo|courriel", re.I), re.compile(r"example|noreply", re.I)),
    "ip": (0.6, re.compile(r"\bip\b|address|adresse|server|host", re.I), re.compile(r"version|release|\bv\b", re.I)),
    "card": (0.7, re.compile(r"card|karte|tarjeta|carte|visa|credit", re.I), re.compile(r"order|isbn|serial", re.I)),
    "phone": (0.7, re.compile(r"phone|\btel|call|mobil|fax", re.I), re.compile(r"score|total", re.I)),
    "iban": (0.8, re.compile(r"iban|bank|konto|cuenta|compte|account", re.I), re.compile(r"serial|part no", re.I)),
    "tax_number": (0.3, re.compile(r"ssn|social security|tax|steuer", re.I), re.compile(r"part no|order", re.I)),
}
CONTEXT_CHARS, CONTEXT_CHARS_AFTER = 40, 20
CONTEXT_WEIGHT = 0.3

#: Score that a span of another kind than the base ones needs.
MIN_SCORE = 0.5


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    return int("".join(str(int(letter, 36)) for letter in iban[4:] + iban[:4])) % 97 == 1


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their @ outwards, so a long run of letters costs nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers that pass mod-97, without words that follow in capitals.

    The search goes on after the number found, or from the next word if none begins here.
    """
    match = IBAN.search(text)
    while match:
        start, found = match.start(), match.group()
        while len(found) > 14 and not passes_mod_97(found.replace(" ", "")):
            found = found.rpartition(" ")[0]
        end = start + 1
        if len(found) > 14:
            end = start + len(found)
            yield start, end
        match = IBAN.search(text, end)


def scored(text: str, kind: str, start: int, end: int) -> Span:
    score, supporting, opposing = CONTEXT[kind]
    before, after = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS_AFTER]
    supported = supporting.search(before) or supporting.search(after)
    score += CONTEXT_WEIGHT * (bool(supported) - bool(opposing.search(before)))
    return Span(kind, start, end, round(min(1.0, max(0.0, score)), 2))


def find_spans(text: str) -> list[Span]:
    """All spans of a text, by kind and then by start."""
    spans = [scored(text, "email", *place) for place in emails(text)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in match.group().split(".")):
            spans.append(scored(text, "ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := digits_of(match.group())) <= 19 and passes_luhn(digits):
            spans.append(scored(text, "card", *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= len(digits_of(match.group())) <= 15:
            spans.append(scored(text, "phone", *match.span()))
    more = [scored(text, "iban", *place) for place in ibans(text)]
    more += [scored(text, "tax_number", *match.span()) for match in TAX_NUMBER.finditer(text)]
    return spans + [span for span in more if span.score >= MIN_SCORE]


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and found, the spans in each whole text of ``docs``; a NULL text has none.

    Each faulty sequence of bytes in a text that is not UTF-8 counts as one character.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
        for batch in batches:
            found = [[s._asdict() for s in find_spans((text or b"").decode("utf-8", "replace"))] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(span))], names=["doc_id", "found"]
            )

    span = T.StructType().add("kind", "string").add("start", "long").add("end", "long").add("score", "double")
    schema = T.StructType([docs.schema["doc_id"], T.StructField("found", T.ArrayType(span))])
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(search, schema)


def count_kind(kind: str) -> Column:
    return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data in every stored document.

    ``spans`` lists all spans as kind:start:end; ``base_sha256`` is a digest of the same list with the
    base kinds only.
    """
    base = F.filter("found", lambda span: span["kind"].isin(*BASE_KINDS))
    return personal_data(documents(spark, data_dir)).select(
        "doc_id",
        *map(count_kind, BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        "found",
    )
