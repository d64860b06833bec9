import itertools
import random

import numpy as np
import pytest

from tally.llm.languages import (
    LanguageModel,
    best_path,
    grams,
    held_out,
    identify,
    label_texts,
    learn_languages,
    letters_only,
    predict_languages,
    with_known_language,
)

# short texts made up for the test
TEXTS = {
    "en": "the quick brown fox jumps over the lazy dog and then it runs away with the other animals of the wood",
    "de": "der schnelle braune fuchs springt über den faulen hund und läuft dann mit den anderen tieren weg",
    "ru": "быстрая коричневая лиса прыгает через ленивую собаку и потом убегает с другими животными леса",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text, lang) for i, (lang, text) in enumerate(TEXTS.items())] + [(8, None, "fr"), (9, "hello", None)]
    return learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_accuracy_on_held_out_documents(spark, data_root):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    rows = predict_languages(spark, f"{data_root}/sf0.01").collect()
    assert sorted(r.doc_id for r in rows) == sorted(truth)
    tested = [r for r in rows if r.held_out]
    assert len(tested) > 250 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in tested]) > 0.98


def test_spans_of_a_mixed_text(model):
    words = TEXTS["en"].split()[:12] + TEXTS["de"].split()[:8]
    (found,) = label_texts(model, [" ".join(words)])
    assert found["lang_pred"] == "en"
    assert [(s["lang"], s["first_word"], s["end_word"]) for s in found["spans"]] == [("en", 0, 12), ("de", 12, 20)]


def test_a_script_leaves_its_languages_only(model):
    found = label_texts(model, ["лл жж", "the лиса", "漢字", "漢字 the dog"])
    assert found[0]["lang_pred"] == "ru" and found[0]["score"] == 1
    assert found[2]["lang_pred"] in model.languages and found[2]["score"] == 0
    assert found[3]["lang_pred"] == "en" and found[3]["score"] < 1


def test_odd_rows(spark, model):
    docs = spark.createDataFrame(
        [(1, None, 0), (2, "", 0), (3, "12 !? 34", 0), (None, "the dog " * 50_000, 0), (5, "the", 0), (5, "the", 0)],
        "doc_id long, text string, score int",
    )
    found = sorted((r.doc_id or 9, r.lang_pred, r.score) for r in identify(docs, model).collect())
    assert found == [(1, "und", 0), (2, "und", 0), (3, "und", 0), (5, "en", 1), (5, "en", 1), (9, "en", 1)]
    assert identify(docs.limit(0), model).collect() == []


def test_without_labels_nothing_is_predicted(spark):
    nothing = learn_languages(spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string"))
    assert label_texts(nothing, ["a b"])[0]["lang_pred"] == "und"


def test_the_path_is_the_best_of_all():
    random.seed(3)
    lengths = np.array([6, 5, 5, 1, 0])
    scores = np.array([[random.uniform(-4, 0) for _ in range(3)] for _ in range(lengths.sum())], np.float32)
    labels = best_path(scores, lengths, penalty=1.5)
    start = 0
    for length in lengths:
        own = scores[start : start + length]
        total = lambda path: sum(own[i][p] for i, p in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(map(total, itertools.product(range(3), repeat=int(length))))
        assert total(labels[start : start + length]) == pytest.approx(best, abs=1e-4)
        start += length


def test_words_are_scored_alike_after_forgetting(monkeypatch):
    model = LanguageModel({("a", "x"): 5, ("a", "^x"): 5, ("b", "y"): 5, ("b", "^y"): 5})
    first = label_texts(model, ["x x y y y", "y"])
    monkeypatch.setattr("tally.llm.languages.MAX_WORDS", 1)
    assert label_texts(model, ["x x y y y", "y"]) == first


def test_words_are_scored_by_their_letter_sequences(model, monkeypatch):
    # odd words made up for the test: unseen letters, marks, signs within and around, none at all
    words = ["dog", "dog,", "(dog)", "d-o-g", "über", "лиса", "漢字", "zzß", "e\u0301a", "x", "^a$", "12", "--", "½dog", "a\U0001f600b"]
    rows, starts = model.gram_rows([letters_only(word) for word in words])
    numbers = model.numbers.to_pylist()
    for word, own in zip(words, np.split(rows, starts[1:]), strict=True):
        known = [model.number(g) if set(g) <= set(model.alphabet) else None for g in grams(letters_only(word))]
        assert own.tolist() == [numbers.index(n) if n in numbers else len(numbers) for n in known]
    text = " ".join(words)
    model.forget()
    (places,) = model.places([text])
    assert len(set(places[:4].tolist())) == 1 and len(model.scores) < len(words)
    together = model.scores[places], model.weights[places], model.letters[places]
    model.forget()
    monkeypatch.setattr("tally.llm.languages.NEW_WORDS_AT_A_TIME", 1)
    (places,) = model.places([text])
    for one, other in zip(together, (model.scores[places], model.weights[places], model.letters[places]), strict=True):
        assert np.array_equal(one, other)


def test_languages_of_any_script_are_known(spark):
    # short texts made up for the test, in scripts that put vowel signs after their letters
    texts = {
        "te": "నేను రోజూ ఉదయం పార్కులో నడుస్తాను మరియు తరువాత పుస్తకం చదువుతాను",
        "km": "ខ្ញុំ ដើរ លេង ក្នុង សួន រាល់ ព្រឹក ហើយ អាន សៀវភៅ",
        "am": "እኔ በየቀኑ ጠዋት በፓርኩ ውስጥ እሄዳለሁ ከዚያም መጽሐፍ አነባለሁ",
        "en": TEXTS["en"],
    }
    rows = [(i, text, lang) for i, (lang, text) in zip([0, 1, 7, 9], texts.items(), strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.lang_pred for r in identify(docs, learn_languages(docs)).collect()} == set(texts)
    assert sorted(r.lang for r in with_known_language(docs.where(~held_out())).collect()) == sorted(r.lang for r in docs.where(~held_out()).collect())


def test_text_that_is_not_utf_8(spark, model):
    docs = spark.sql("SELECT 1L AS doc_id, CAST(X'74686520ff646f67' AS STRING) AS text")
    assert identify(docs, model).first().lang_pred == "en"


def test_documents_without_a_language_go(spark):
    ids = [0, 1, 7]  # none of them held out
    rows = [(i, text, lang, 0) for i, (lang, text) in zip(ids, TEXTS.items(), strict=True)]
    rows += [(8, None, "fr", 1), (9, "漢字 12", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    kept = with_known_language(docs)
    assert kept.schema.names == docs.columns and sorted(r.doc_id for r in kept.collect()) == ids
