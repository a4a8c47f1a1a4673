import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.compare import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, create_table
from threadtone.llm.ftrl import Ftrl
from threadtone.llm.toxicity import FeatureConfig, join_labels, train_toxicity

EXAMPLES_SCHEMA = "text string, label int"


def make_synthetic_example(rng):
    """Return a (text, label) pair. Insults are made up: one word, or two harmless words with exactly one between them."""
    kind = rng.choices(["clean", "word", "phrase"], [6, 1, 1])[0]
    gap = generate_text(rng, 1 if kind == "phrase" else 4)
    middle = "Blorpish!" if kind == "word" else f"you {gap} turnip"
    return (
        f"{generate_text(rng, rng.randrange(60))} {middle} {generate_text(rng, rng.randrange(60))}",
        int(kind != "clean"),
    )


def scores(spark, model, texts):
    scored_df = documents(spark, texts).select(
        "doc_id", model.score("text").alias("score")
    )
    return [score for _, score in collect_sorted_tuples(scored_df)]


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    rows = [make_synthetic_example(rng) for _ in range(1500)]
    return create_table(
        spark, [*rows, *[rows[0]] * 700, (None, 0), ("blorpish", None)], EXAMPLES_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity(examples, learner_bytes=300_000)


def test_model_is_sparse_and_accurate_on_unseen_texts(spark, model):
    rng = random.Random(2)
    texts, labels = zip(*(make_synthetic_example(rng) for _ in range(400)))
    assert (
        np.mean((np.array(scores(spark, model, list(texts))) >= 0.5) == labels) >= 0.99
    )
    assert 0 < len(model.weights) < 1000


def test_detects_insult_at_end_of_long_text_without_flagging_edge_cases(spark, model):
    long_text = generate_text(random.Random(3), 30_000, "south")
    toxic_score, *clean_scores = scores(
        spark, model, [f"{long_text} blorpish", long_text, *EDGE_CASE_TEXTS]
    )
    assert toxic_score > 0.5 and all(0 <= score < 0.5 for score in clean_scores)


def test_max_weights_keeps_largest_weights_regardless_of_partitioning(examples, model):
    pruned_model = train_toxicity(
        examples.repartition(7), learner_bytes=300_000, max_weights=3
    )
    top_indices = np.sort(
        np.lexsort((model.coordinates, -np.abs(model.weights).round(9)))[:3]
    )
    assert sorted(pruned_model.weights) == pytest.approx(
        sorted(model.weights[top_indices])
    )


def test_insult_rare_in_every_learner_keeps_its_weight(spark):
    # The insult is made up for this test. It appears in 20 texts, spread over about 100 learners.
    rng = random.Random(4)
    rows = [make_synthetic_example(rng) for _ in range(4000)] + [
        (f"{generate_text(rng, 30)} zibquax", 1) for _ in range(20)
    ]
    trained_model = train_toxicity(
        create_table(spark, rows, EXAMPLES_SCHEMA), learner_bytes=18_000
    )
    toxic_logit, baseline_logit = (
        math.log(score / (1 - score))
        for score in scores(spark, trained_model, ["zibquax", ""])
    )
    assert toxic_logit - baseline_logit > 2 and toxic_logit > 0


def test_duplicate_examples_do_not_change_model(examples, model):
    dedup_model = train_toxicity(examples.distinct(), learner_bytes=300_000)
    assert np.array_equal(
        dedup_model.coordinates, model.coordinates
    ) and dedup_model.weights == pytest.approx(model.weights)


def test_empty_training_set_gives_neutral_scores(spark):
    model = train_toxicity(create_table(spark, [], EXAMPLES_SCHEMA))
    assert (
        scores(spark, model, ["anything", None]) == [0.5, 0.5]
        and scores(spark, model, []) == []
    )
    assert (
        scores(
            spark,
            train_toxicity(create_table(spark, [(None, 0)], EXAMPLES_SCHEMA)),
            ["anything"],
        )[0]
        < 0.5
    )


def test_join_labels_returns_one_row_per_labeled_document(spark):
    docs_df = documents(spark, ["a", "b", "c", (None, "d")]).withColumn(
        "label", lit("mine")
    )
    labels_df = create_table(
        spark,
        [(0, 0), (0, 1), (1, None), (2, 0), (2, 0), (None, 1), (9, 1)],
        "doc_id long, toxic int",
    )
    assert collect_sorted_tuples(join_labels(docs_df, labels_df)) == [
        ("a", 1),
        ("c", 0),
    ]


def test_ngram_features_do_not_cross_text_boundaries():
    config = FeatureConfig(ngrams=3, skips=2, stems=())
    row_indices, feature_indices, _ = config.of(
        pa.array(["a b c d", "", "A, b; c. D", "a"])
    )
    assert np.bincount(row_indices).tolist() == [4 + 3 + 2 + 2 + 1, 0, 12, 1]
    assert (
        feature_indices[row_indices == 0].tolist()
        == feature_indices[row_indices == 2].tolist()
    )


def test_single_ftrl_update_matches_closed_form():
    optimizer = Ftrl(alpha=0.5, beta=1, l1=0.3, l2=2, epochs=1)
    weights, bias = optimizer.fit(
        [(np.array([0, 1]), np.array([4.0, 1.0]))], np.array([True]), 3
    )
    error = 1 - 0.75
    assert weights.tolist() == pytest.approx(
        [(4 * error - 0.3) / ((1 + 4 * error) / 0.5 + 2), 0, 0]
    )
    assert bias == pytest.approx(math.log(3) + error / ((1 + error) / 0.5 + 2))
