import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_table, words_of
from threadtone.llm.mixing import Margin, keyword_topic, rake, word_count

TARGETS = [
    {"web": 0.4, "books": 0.35, "news": 0.25},
    {"north": 0.55, "south": 0.45},
    {"sport": 0.3, "law": 0.7},
]
MARGIN_COLUMNS = ["source", "lang", "topic"]


@pytest.fixture(scope="module")
def corpus(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "news"], [6, 2, 1])[0]
        lang = "north" if rng.random() < (0.8 if source == "web" else 0.5) else "south"
        rows.append(
            (
                doc_id,
                "",
                source,
                lang,
                rng.choice(["sport", "law"]),
                rng.randrange(1, 40),
            )
        )
    return create_table(
        spark,
        rows,
        "doc_id long, text string, source string, lang string, topic string, tokens long",
    )


def expected_tokens(mixture, margin_index):
    totals = Counter()
    for cell in collect_dicts(mixture.cells):
        totals[cell["levels"][margin_index]] += cell["tokens"] * cell["rate"]
    return totals


def test_rates_match_dense_raking_and_sample_meets_target_margins(corpus):
    mixture = rake(
        corpus,
        [Margin(*pair) for pair in zip(MARGIN_COLUMNS, TARGETS)],
        col("tokens"),
        0.2,
        tolerance=1e-4,
    )
    cells = {
        tuple(list(t).index(v) for t, v in zip(TARGETS, cell["levels"])): cell
        for cell in collect_dicts(mixture.cells)
    }
    tokens = np.array(
        [cells[index]["tokens"] for index in np.ndindex(3, 2, 2)], float
    ).reshape(3, 2, 2)
    fitted = tokens.copy()
    for axis in [0, 1, 2] * 50:
        marginals = fitted.sum(tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            np.reshape(list(TARGETS[axis].values()), marginals.shape)
            * 0.2
            * tokens.sum()
            / marginals
        )
    assert [cells[index]["rate"] for index in np.ndindex(3, 2, 2)] == pytest.approx(
        (fitted / tokens).ravel(), rel=2e-3
    )

    sample = collect_dicts(mixture.sample(corpus))
    sampled_tokens = sum(row["tokens"] for row in sample)
    assert sampled_tokens == pytest.approx(0.2 * tokens.sum(), rel=0.05)
    for column, target_shares in zip(MARGIN_COLUMNS, TARGETS):
        actual_shares = {
            level: sum(row["tokens"] for row in sample if row[column] == level)
            / sampled_tokens
            for level in target_shares
        }
        assert actual_shares == pytest.approx(target_shares, abs=0.025)
    assert collect_sorted_tuples(
        mixture.sample(corpus.repartition(5)), "doc_id"
    ) == sorted((row["doc_id"],) for row in sample)


def test_caps_small_source_at_max_rate_and_redistributes_shortfall(spark):
    sources = ["large"] * 600 + ["middle"] * 390 + ["tiny"] * 4 + ["banned"] * 6
    docs = documents(
        spark, [(doc_id, "", None, source) for doc_id, source in enumerate(sources)]
    )
    mixture = rake(
        docs,
        [Margin("source", {"large": 1, "middle": 1, "tiny": 1})],
        word_count(),
        0.5,
        max_rate=3,
    )
    assert expected_tokens(mixture, 0) == pytest.approx(
        {"large": 244, "middle": 244, "tiny": 12, "banned": 0}
    )
    sample_counts = Counter(
        (row["source"], row["doc_id"]) for row in collect_dicts(mixture.sample(docs))
    )
    assert [
        copies
        for (source, _), copies in sample_counts.items()
        if source in ("tiny", "banned")
    ] == [3] * 4


def test_reports_conflicting_margins(spark, caplog):
    docs = documents(
        spark,
        [(doc_id, "", "ab"[doc_id % 2], "ab"[doc_id % 2]) for doc_id in range(100)],
    )
    mixture = rake(
        docs,
        [Margin("source", {"a": 3, "b": 1}), Margin("lang", {"a": 1, "b": 3})],
        word_count(),
        0.4,
    )
    assert mixture.error == pytest.approx(0.5) and "cannot all be met" in caplog.text
    assert expected_tokens(mixture, 0) == pytest.approx({"a": 30, "b": 10})


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_full_sample_preserves_edge_case_rows(spark, texts):
    docs = documents(
        spark,
        [
            *enumerate(texts),
            *enumerate(texts),
            *((None, text, "north", "web") for text in texts),
        ],
    )
    docs = docs.withColumns(
        {
            name: lit("mine")
            for name in ("rate", "copies", "levels", "_cell", "_original")
        }
    )
    mixture = rake(
        docs,
        [Margin("source", exponent=0), Margin("lang")],
        word_count(),
        token_share=1,
    )
    assert collect_sorted_tuples(mixture.sample(docs)) == collect_sorted_tuples(docs)


def test_word_counts_and_topics(spark):
    topic = keyword_topic(
        "text", {"numbers": ["1234", "two"], "first": ["One", "one"]}, "other"
    )
    actual = collect_sorted_tuples(
        documents(spark, EDGE_CASE_TEXTS).select(
            "doc_id", word_count().alias("words"), topic.alias("topic")
        )
    )
    assert [n_words for _, n_words, _ in actual] == [
        len(words_of(text)) + 1 for text in EDGE_CASE_TEXTS
    ]
    assert [name for _, _, name in actual[:6]] == ["other"] * 3 + [
        "first",
        "numbers",
        "numbers",
    ]
