import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tally.llm.personal_data import BASE_KINDS, find_personal_data, find_spans, personal_data


def luhn(digits):
    total = 0
    for i, digit in enumerate(reversed(digits)):
        total += sum(divmod(int(digit) * (1 + i % 2), 10))
    return total % 10 == 0


def plain_spans(text):
    """The base spans by searching the whole text with each pattern."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, holds in rules for m in re.finditer(pattern, text) if holds(m)]


def base(text):
    return [span[:3] for span in find_spans(text) if span.kind in BASE_KINDS]


# the card, account and telephone numbers below are made up for the test
@pytest.mark.parametrize(
    "text",
    [
        "a@b.c_x@d.e.f@g.h @x.y a@b a@b. é@x.yy %@-.- a@@b.c",
        "1.2.3.4.5.6.7.8 256.1.1.1 0255.001.1.1 1.2.3 01.2.3.4",
        "4111 1111 1111 1111 4111-1111-1111-1111- 41111111111111111 0000000000000000",
        "+1 (555) 010-9999 ++49 30 1234567. +1234567 +12345678901234567",
    ],
)
def test_base_spans_equal_a_plain_search(text):
    assert base(text) == plain_spans(text)


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="a1204 .@+-(_é", max_size=50))
def test_base_spans_equal_a_plain_search_on_any_text(text):
    assert base(text) == plain_spans(text)


def test_long_runs_take_linear_time():
    assert base("a" * 1_000_000 + " " + "1" * 100_000 + "@" * 1000 + "." * 100_000) == []


def test_checksums_and_context_decide_on_other_kinds():
    account = "GB82 WEST 1234 5698 7654 32"
    (span,) = [s for s in find_spans(f"pay {account} NOW") if s.kind == "iban"]
    assert (span.start, span.end) == (4, 4 + len(account))
    assert not [s for s in find_spans(account.replace("82", "83")) if s.kind == "iban"]
    assert [s.kind for s in find_spans("his SSN is 123-45-6789")] == ["tax_number"]
    assert find_spans("part 123-45-6789") == []
    sure, unsure = (find_spans(f"{word} 10.1.2.3")[0].score for word in ("server", "version"))
    assert sure > unsure


def test_account_numbers_beside_other_codes():
    # account numbers made up for the test
    first, second = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for text in (f"{first} {second}", f"account AB12 {first}", f"AB12 CD34 {second} {first} {second} AB12"):
        found = [text[s.start : s.end] for s in find_spans(text) if s.kind == "iban"]
        assert found == re.findall(f"{first}|{second}", text)


def test_stored_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = find_personal_data(spark, small_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        spans = plain_spans(texts[r.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans) for k in BASE_KINDS]
        assert r.spans.startswith(listed)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "", 2)], "doc_id long, text string, found int")
    assert [r.found for r in personal_data(docs).collect()] == [[], [], []]
    assert personal_data(docs.limit(0)).collect() == []
    faulty = spark.sql("SELECT 1L AS doc_id, CAST(X'ffff20612b3140622e6364' AS STRING) AS text")  # two bad bytes, then a+1@b.cd
    assert [(s.kind, s.start, s.end) for s in personal_data(faulty).first().found] == [("email", 3, 11)]


def test_words_after_a_number_speak_for_it():
    assert [s.kind for s in find_spans("123-45-6789 (SSN)")] == ["tax_number"]  # a made-up number
