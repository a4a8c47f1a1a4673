"""Evaluate trained models on held-out data."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from tests.compare import collect_dicts, collect_sorted_tuples
from tests.rows import time_at, make_df, make_archive_row
from threadtone.functions.text import letter_tokens
from threadtone.jobs import training
from threadtone.models.text_classifier import (
    SEARCH_SPACE,
    Hyperparameters,
    TextClassifier,
    train,
    tune,
)
from threadtone.operators.tracking import RUN_SCHEMA
from threadtone.plans import learning
from threadtone.schemas import SENTIMENT_FIELDS
from threadtone.sources.batch_table import BatchTable
from threadtone.sources.tables import read_table


def read_metric_values(spark, output_dir, metric_name):
    runs_df = BatchTable(spark, f"{output_dir}/runs", RUN_SCHEMA).read()
    return [
        value
        for (value,) in collect_sorted_tuples(
            runs_df.filter(col("name") == metric_name), "metric_value"
        )
    ]


def accuracy(rows, label_col):
    eval_rows = [
        row
        for row in rows
        if row[label_col] in ("POSITIVE", "NEGATIVE")
        and row["sentiment_label"] != "NEUTRAL"
    ]
    assert all(
        0.5 <= row["sentiment_score"] == round(row["sentiment_score"], 4) <= 1
        for row in eval_rows
    )
    return np.mean([row[label_col] == row["sentiment_label"] for row in eval_rows])


@pytest.mark.parametrize(("scale", "at_least"), [("sf0.01", 0.72), ("sf0.1", 0.8)])
def test_held_out_accuracy_meets_threshold_and_is_logged(
    spark, data_root, tmp_path, scale, at_least
):
    texts_df = read_table(spark, f"{data_root}/{scale}", "labeled_texts")
    held_out_accuracy = accuracy(
        collect_dicts(training.train_sentiment(texts_df, str(tmp_path))), "label"
    )
    assert held_out_accuracy >= at_least
    assert read_metric_values(spark, tmp_path, "held_out_accuracy") == [
        pytest.approx(held_out_accuracy)
    ]


def test_training_ignores_held_out_and_invalid_rows(spark, tmp_path):
    train_examples = [
        ("good", "POSITIVE"),
        ("bad", "NEGATIVE"),
        ("bad", "positive"),
        ("bad", None),
        (None, "POSITIVE"),
    ]
    held_out = [
        "good",
        "GOOD",
        "x " * 511 + "good bad bad",
        "unseen 123",
        "\u00a0",
        None,
    ]
    rows = [(text, label, False) for text, label in train_examples * 3] + [
        (text, "NEGATIVE", True) for text in held_out * 9
    ]
    texts_df = make_df(
        spark, "labeled_texts", [(n, *row) for n, row in enumerate(rows)]
    )
    predictions_df = training.train_sentiment(texts_df, str(tmp_path))
    predictions = {
        text: prediction
        for text, *prediction in collect_sorted_tuples(
            predictions_df, "text", *SENTIMENT_FIELDS
        )
    }

    assert predictions["good"][0] == "POSITIVE"
    assert predictions["good"] == predictions["GOOD"] == predictions[held_out[2]]
    assert predictions["unseen 123"][1] == 0.5
    assert predictions["\u00a0"] == predictions[None] == ["NEUTRAL", 0.0]

    loaded_model = TextClassifier.load(spark, training.model_path(str(tmp_path)))
    assert collect_sorted_tuples(
        loaded_model.score(texts_df.filter("held_out"), col("text"))
    ) == collect_sorted_tuples(predictions_df)


@pytest.mark.parametrize(("scale", "at_least"), [("sf0.01", 0.66), ("sf0.1", 0.73)])
def test_trained_model_scores_all_posts(spark, data_root, scale, at_least):
    input_dir = f"{data_root}/{scale}"
    stored_labels = dict(
        collect_sorted_tuples(
            read_table(spark, input_dir, "post_archive"), "row_id", "sentiment_label"
        )
    )
    scores = sorted(
        collect_dicts(learning.learned_sentiment_scoring(spark, input_dir)),
        key=lambda row: -row["row_id"],
    )
    assert [row["row_id"] for row in scores] == sorted(stored_labels, reverse=True)
    first_rows = {
        row["id"]: row | {"stored": stored_labels[row["row_id"]]} for row in scores
    }
    assert accuracy(first_rows.values(), "stored") >= at_least


@pytest.mark.parametrize(("scale", "at_least"), [("sf0.01", 0.65), ("sf0.1", 0.72)])
def test_distilled_model_agrees_with_stored_labels(spark, data_root, scale, at_least):
    predictions = collect_dicts(
        learning.learned_sentiment_distill(spark, f"{data_root}/{scale}")
    )
    assert accuracy(predictions, "stored_label") >= at_least


def test_distilled_model_uses_class_prior_for_blank_post(spark, tmp_path):
    rows = [
        make_archive_row(1),
        make_archive_row(2),
        make_archive_row(3, text=" ", written_at=time_at(hours=96)),
    ]
    rows.append(
        make_archive_row(4, sentiment_label="NEUTRAL", written_at=time_at(hours=96))
    )
    predictions_df = training.distill_sentiment(
        make_df(spark, "post_archive", rows), str(tmp_path)
    )
    smoothing = Hyperparameters().smoothing
    prior = (2 + smoothing) / (2 + 2 * smoothing)
    assert collect_sorted_tuples(predictions_df, "id", *SENTIMENT_FIELDS) == [
        (3, "POSITIVE", round(prior, 4))
    ]


def test_distilled_model_does_not_truncate_before_or_after_reload(spark, tmp_path):
    texts = {"POSITIVE": "x " * 600 + "good", "NEGATIVE": "x " * 600 + "bad"}
    rows = [
        make_archive_row(
            hours + n, text=text, sentiment_label=label, written_at=time_at(hours=hours)
        )
        for n, (label, text) in enumerate(texts.items())
        for hours in (0, 96)
    ]
    predictions_df = training.distill_sentiment(
        make_df(spark, "post_archive", rows), str(tmp_path)
    )
    loaded_model = TextClassifier.load(spark, training.model_path(str(tmp_path)))
    for scored_df in (predictions_df, loaded_model.score(predictions_df, col("text"))):
        assert (
            dict(collect_sorted_tuples(scored_df, "sentiment_label", "text")) == texts
        )


def test_cross_validation_matches_manual_k_fold(spark, data_dir):
    texts_df = read_table(spark, data_dir, "labeled_texts")
    params = Hyperparameters(4, 0.5)
    fold = pmod(F.hash(letter_tokens(col("text"))), 2)
    fold_accuracies = [
        accuracy(
            collect_dicts(
                train(texts_df.filter(fold != n), params).score(
                    texts_df.filter(fold == n), col("text")
                )
            ),
            "label",
        )
        for n in range(2)
    ]
    _, (_, trial) = tune(texts_df, [Hyperparameters(0, 9.0), params], folds=2)
    assert (trial.accuracy, trial.deviation) == pytest.approx(
        (np.mean(fold_accuracies), np.std(fold_accuracies))
    )


def test_tuning_logs_all_trials_and_saves_best_model(spark, data_dir, tmp_path):
    texts_df = read_table(spark, data_dir, "labeled_texts")
    trials = collect_dicts(training.tune_sentiment(texts_df, str(tmp_path)))
    (best_trial,) = (trial for trial in trials if trial["is_best"])
    assert len(trials) == len(SEARCH_SPACE)
    assert read_metric_values(spark, tmp_path, "cv_accuracy") == sorted(
        trial["cv_accuracy"] for trial in trials
    )
    assert best_trial["cv_accuracy"] == max(trial["cv_accuracy"] for trial in trials)

    best_model = TextClassifier.load(spark, training.model_path(str(tmp_path)))
    held_out_accuracy = accuracy(
        collect_dicts(best_model.score(texts_df.filter("held_out"), col("text"))),
        "label",
    )
    assert (
        held_out_accuracy == pytest.approx(best_trial["held_out_accuracy"])
        and held_out_accuracy >= 0.72
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_front_page_model_meets_held_out_auc_threshold(
    spark, data_root, tmp_path, scale
):
    tables = (
        read_table(spark, f"{data_root}/{scale}", name)
        for name in ("feature_requests", "post_archive")
    )
    rows = collect_dicts(training.train_front_page(*tables, str(tmp_path)))
    assert all((row["probability"] is not None) == row["has_features"] for row in rows)
    negative_probs, positive_probs = (
        np.array(
            [
                row["probability"]
                for row in rows
                if row["has_features"] and row["front_page"] == label
            ]
        )
        for label in (0, 1)
    )
    auc = (np.sign(positive_probs[:, None] - negative_probs).mean() + 1) / 2
    assert auc >= 0.75
    assert read_metric_values(spark, tmp_path, "held_out_auc") == [
        pytest.approx(auc, abs=0.01)
    ]
    assert (
        LogisticRegressionModel.load(training.model_path(str(tmp_path))).numClasses == 2
    )


def test_front_page_probability_is_half_without_training_rows(spark, tmp_path):
    entities_df = make_df(
        spark,
        "feature_requests",
        [(1, 1, time_at(hours=1), 1), (2, None, time_at(hours=1), None)],
    )
    predictions_df = training.train_front_page(
        entities_df,
        make_df(spark, "post_archive", [make_archive_row(1)]),
        str(tmp_path),
    )
    assert collect_sorted_tuples(predictions_df, "entity_row_id", "probability") == [
        (1, pytest.approx(0.5)),
        (2, None),
    ]
