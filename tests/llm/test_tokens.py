import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tally.llm.tokens import WordEncoder, tokenizer_path


@pytest.fixture(scope="module")
def plain():
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def words():
    return WordEncoder(tokenizer_path(), "I", max_words=50)


def same(plain, words, text):
    got = np.frombuffer(words.encode(text.encode()), "<u4").tolist()
    assert got == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n ",
        "Don't stop. I'm here, 'S 123 a1b2...,., x.,",
        "a<|endoftext|>b <|endoftext|> <|ENDOFTEXT|>",
        "É è ß İ ΑΣ Σ. ς naïve ̈e 가 日本語 ʼn",
        "one\x1ctwo\x85three\xa0four five\x0bsix\x00seven",
        "a" * 5000,
    ],
)
def test_ids_equal_those_of_the_whole_text(plain, words, text):
    same(plain, words, text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("aAeésSTΣςß.,'<|> \n\ẗ 19!ñÑİ日"), max_size=40))
def test_ids_equal_for_any_mix_of_characters(plain, words, text):
    same(plain, words, text)


def test_ids_of_stored_texts_equal(spark, plain, words, small_dir):
    for row in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect():
        same(plain, words, row.text)


def test_special_strings_can_be_ordinary_text():
    encoder = WordEncoder(tokenizer_path(), "I", special_text=False)
    end = encoder.tokenizer.token_to_id("<|endoftext|>")
    assert end not in np.frombuffer(encoder.encode(b"a <|endoftext|> b"), "<u4")
