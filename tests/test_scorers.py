import math
import sys

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import collect_dicts, collect_sorted_tuples
from tests.rows import PIECES, make_df, lexicon
from threadtone.functions.text import letter_tokens, split_words
from threadtone.models import subword
from threadtone.models.lexicon import LexiconScorer
from threadtone.models.scorer import ModelScorer
from threadtone.models.subword import SubwordScorer

NEUTRAL_PREDICTION = ("NEUTRAL", 0.0)

EXPECTED_LEXICON_PREDICTIONS = {
    None: NEUTRAL_PREDICTION,
    "": NEUTRAL_PREDICTION,
    "plain goodly": NEUTRAL_PREDICTION,
    "fine dull": NEUTRAL_PREDICTION,
    "GoOd": ("POSITIVE", 1.0),
    "good2bad_": ("NEGATIVE", 0.6),
    "\u00e9good \u212abad": ("NEGATIVE", 0.6),
    "fine " * 17 + "dull " * 15: ("POSITIVE", 0.5312),
    "fine " * 19 + "dull " * 13: ("POSITIVE", 0.5938),
    "x " * 511 + "dull great": ("NEGATIVE", 1.0),
}


def predict_sentiments(spark, scorer, texts):
    scored_df = scorer.score(
        make_df(spark, "text string", [(text,) for text in texts]), col("text")
    )
    return {
        text: tuple(prediction)
        for text, *prediction in collect_sorted_tuples(scored_df)
    }


@pytest.mark.parametrize("max_inline_words", [100, 2], ids=["inlined", "joined"])
def test_lexicon_scorer(spark, max_inline_words):
    scorer = lexicon(spark, max_inline_words=max_inline_words)
    assert (
        predict_sentiments(spark, scorer, EXPECTED_LEXICON_PREDICTIONS)
        == EXPECTED_LEXICON_PREDICTIONS
    )

    arrays_df = make_df(
        spark,
        "n int, texts array<string>",
        [(0, None), (1, []), (2, ["GoOd", "", "good2bad_", "GoOd"])],
    )
    results = dict(collect_sorted_tuples(scorer.score_lists(arrays_df, "texts")))
    assert (results[0], results[1]) == (None, [])
    assert [result["sentiment_label"] for result in results[2]] == [
        "POSITIVE",
        "NEUTRAL",
        "NEGATIVE",
        "POSITIVE",
    ]


def test_lexicon_without_usable_words_predicts_neutral(spark):
    scorer = LexiconScorer(
        make_df(spark, "sentiment_lexicon", [("it's", 3), ("plain", 0)])
    )
    assert predict_sentiments(spark, scorer, ["it's plain"]) == {
        "it's plain": NEUTRAL_PREDICTION
    }


def test_tokenization_matches_python_for_all_code_points(spark):
    text = "x".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    non_ascii = text[256:].replace("x", "")
    texts_df = make_df(spark, "whole string, beyond_ascii string", [(text, non_ascii)])
    assert collect_sorted_tuples(
        texts_df.select(split_words(col("whole")), letter_tokens(col("beyond_ascii")))
    ) == [(text.split(), [])]


def test_subword_tokenization(spark):
    expected = {
        None: [],
        "\u00a0\u001f": [],
        "GOODly!": ["good", "##ly", "!"],
        "goaod": ["go", "##a", "##od"],
        "goodx \U0001f600": ["[UNK]", "[UNK]"],
        "a" * 100: ["a"] + ["##a"] * 99,
        "a" * 101: ["[UNK]"],
        "! " * 510 + "?": ["!"] * 510 + ["[UNK]"],
    }
    scorer = SubwordScorer(make_df(spark, "model_pieces", list(PIECES.items())))
    texts_df = make_df(spark, "text string", [(text,) for text in expected])
    for row in collect_dicts(
        scorer.score(scorer.with_pieces(texts_df, col("text")), col("text"))
    ):
        pieces = expected[row["text"]]
        assert (row["piece_count"], row["unknown_count"]) == (
            len(pieces),
            pieces.count("[UNK]"),
        )
        assert (row["pieces"], row["truncated"]) == (pieces[:510], len(pieces) > 510)
        logit = sum(
            PIECES.get(piece, 0) / math.sqrt(len(pieces[:510]))
            for piece in pieces[:510]
        )
        assert row["sentiment_score"] == (
            round(1 / (1 + math.exp(-abs(logit))), 4) if pieces else 0
        )


def test_rejects_vocabulary_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(subword, "MAX_VOCABULARY", 3)
    with pytest.raises(ValueError, match="at most 3 pieces"):
        SubwordScorer(make_df(spark, "model_pieces", list(PIECES.items())))


def test_model_scorer_loads_lazily_and_skips_blank_texts(spark):
    load_count = spark.sparkContext.accumulator(0)

    def load_model(slope):
        load_count.add(1)
        return lambda texts: np.array(
            [slope * float(text) for text in texts.to_pylist()]
        )

    scorer = ModelScorer(spark, "number", math.log(3), load_model)
    assert predict_sentiments(spark, scorer, [None, " "]) == {
        None: NEUTRAL_PREDICTION,
        " ": NEUTRAL_PREDICTION,
    }
    assert load_count.value == 0

    predictions = predict_sentiments(spark, scorer, ["1", "", "-2", "0"] * 50)
    assert predictions == {
        "1": ("POSITIVE", 0.75),
        "": NEUTRAL_PREDICTION,
        "-2": ("NEGATIVE", 0.9),
        "0": ("POSITIVE", 0.5),
    }
    assert 1 <= load_count.value <= spark.sparkContext.defaultParallelism


def test_model_scorer_preserves_array_order_without_shuffle(spark, capsys):
    scorer = ModelScorer(
        spark,
        "number",
        math.log(3),
        lambda slope: lambda texts: slope * texts.cast("f8").to_numpy(),
    )
    rows = [(0, None), (1, []), (2, ["1", " ", "-2", None]), (3, ["0"]), (3, ["0"])]
    scored_df = scorer.score_lists(
        make_df(spark, "n int, texts array<string>", rows), "texts"
    )
    assert collect_sorted_tuples(scored_df, "n", "results.text") == rows
    scores = [
        row_scores
        for _, row_scores in collect_sorted_tuples(
            scored_df, "n", "results.sentiment_score"
        )
    ]
    assert scores == [None, [], [0.75, 0, 0.9, 0], [0.5], [0.5]]
    scored_df.explain()
    assert "Exchange" not in capsys.readouterr().out
