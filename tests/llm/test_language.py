import random

import pytest

from tests.compare import collect_dicts
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from threadtone.llm.language import LanguageModel, train_languages


def predict_languages(spark, model, texts, **options):
    rows = collect_dicts(
        documents(spark, texts).select(
            "doc_id", model.identify("text", **options).alias("verdict")
        )
    )
    return [row["verdict"] for row in sorted(rows, key=lambda row: row["doc_id"])]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 150, lang), lang)
        for doc_id in range(60)
        for lang in SYLLABLES
    ]
    rows += [
        (None, None, "north"),
        (1, "unlabelled", None),
        (2, "123", "digits"),
        *[rows[1]] * 100,
    ]
    return train_languages(
        documents(spark, rows), texts_per_language=40, dictionary_bytes=4096
    )


def test_dictionaries_are_size_limited_and_ordered_by_language_frequency(model):
    assert list(model.dictionaries) == ["south", "east", "north"]
    assert all(4000 < len(content) <= 4096 for content in model.dictionaries.values())


def test_identifies_unseen_texts_ignoring_case_digits_and_punctuation(spark, model):
    rng = random.Random(2)
    expected_langs = list(SYLLABLES) * 40
    texts = [
        generate_text(rng, rng.choice([12, 80, 3000]), lang) for lang in expected_langs
    ]
    texts[:9] = [text.upper().replace(" ", "!! 42 | ") for text in texts[:9]]
    predictions = predict_languages(spark, model, texts)
    assert [prediction["lang"] for prediction in predictions] == expected_langs
    assert all(
        0.9 < prediction["score"] <= 1 and not prediction["rejected"]
        for prediction in predictions
    )


def test_uses_full_text_and_rejects_low_margin_predictions(spark, model):
    rng = random.Random(3)
    word_counts = [(3000, 9000), (2300, 2000)]
    texts = [
        f"{generate_text(rng, n_north, 'north')} {generate_text(rng, n_south, 'south')}"
        for n_north, n_south in word_counts
    ]
    mostly_south, ambiguous = predict_languages(spark, model, texts, min_margin=0.05)
    assert (mostly_south["lang"], mostly_south["rejected"], ambiguous["rejected"]) == (
        "south",
        False,
        True,
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "́ ² 🙂"]
    for text, prediction in zip(texts, predict_languages(spark, model, texts)):
        has_letter = any(map(str.isalpha, text or ""))
        assert (prediction["lang"] in SYLLABLES) == has_letter and 0 <= prediction[
            "score"
        ] <= 1
        assert has_letter or prediction == {
            "lang": "und",
            "score": 0,
            "margin": 0,
            "rejected": True,
        }


def test_handles_single_language_and_empty_models(spark, model):
    texts = [generate_text(random.Random(4), 100, lang) for lang in ("north", "east")]
    predictions = predict_languages(
        spark, LanguageModel({"north": model.dictionaries["north"]}), texts
    )
    assert [
        (prediction["lang"], prediction["rejected"]) for prediction in predictions
    ] == [("north", False), ("north", True)]
    assert [
        prediction["lang"]
        for prediction in predict_languages(
            spark, train_languages(documents(spark, [])), texts
        )
    ] == ["und"] * 2
    assert predict_languages(spark, model, []) == []
