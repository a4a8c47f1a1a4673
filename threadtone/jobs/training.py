"""Training jobs. Each saves its model as ``<output_dir>/model`` and logs to the table ``<output_dir>/runs``."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import timedelta
from functools import reduce

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit

from threadtone.functions.posts import scoring_text
from threadtone.functions.text import NO_TOKEN_LIMIT
from threadtone.functions.times import shift_time
from threadtone.models import front_page, text_classifier
from threadtone.models.scorer import Scorer
from threadtone.models.text_classifier import Hyperparameters, TextClassifier
from threadtone.operators.evaluation import evaluate
from threadtone.operators.features import (
    POST_FEATURES_AS_FETCHED,
    get_historical_features,
)
from threadtone.operators.latest import get_latest_snapshots, get_max_timestamp
from threadtone.operators.tracking import RUN_SCHEMA, named_run
from threadtone.schemas import NEUTRAL
from threadtone.sources.batch_table import BatchTable, write_report
from threadtone.sources.storage import materialize, scratch_scope

TEST_PERIOD = timedelta(hours=96)


def model_path(output_dir: str) -> str:
    """Return the path where a training job saves its model."""
    return f"{output_dir}/model"


def _log_runs(output_dir: str, *runs: DataFrame) -> None:
    BatchTable(runs[0].sparkSession, f"{output_dir}/runs", RUN_SCHEMA).append(
        reduce(DataFrame.union, runs)
    )


def _is_recent(df: DataFrame, timestamp_col: str, period: timedelta) -> Column:
    return shift_time(timestamp_col, period) > lit(get_max_timestamp(df, timestamp_col))


def _save_and_evaluate(
    model: TextClassifier, test_df: DataFrame, output_dir: str
) -> float | None:
    """Save the model, then log and return its accuracy on the valid examples in ``test_df``."""
    model.save(model_path(output_dir))
    is_correct = (col("sentiment_label") == col("label")).cast("int")
    scored = model.score(
        text_classifier.filter_trainable_examples(test_df), col("text")
    )
    row_count, accuracy = scored.agg(count("*"), avg(is_correct)).first()
    params = {"model_name": model.name, **asdict(model.settings)}
    metrics = {"held_out_rows": row_count, "held_out_accuracy": accuracy}
    _log_runs(output_dir, named_run(test_df.sparkSession, "training", params, metrics))
    return accuracy


def train_sentiment(
    labeled: DataFrame, output_dir: str, settings: Hyperparameters = Hyperparameters()
) -> DataFrame:
    """Train a sentiment classifier on the training split and return the held-out rows with their predictions."""
    model = text_classifier.train(labeled.filter(~col("held_out")), settings)
    held_out = labeled.filter("held_out")
    _save_and_evaluate(model, held_out, output_dir)
    return model.score(held_out, col("text"))


def tune_sentiment(labeled: DataFrame, output_dir: str) -> DataFrame:
    """Tune hyperparameters by cross-validation, log every trial, save the best model and return one row per trial.

    The held-out set is excluded from model selection and is used only to evaluate the best model.
    """
    spark = labeled.sparkSession
    model, trials = text_classifier.tune(labeled.filter(~col("held_out")))
    best_trial = max(trials, key=lambda trial: trial.accuracy)
    runs, rows = [], []
    held_out_accuracy = _save_and_evaluate(
        model, labeled.filter("held_out"), output_dir
    )
    for trial_no, trial in enumerate(trials, 1):
        params = asdict(trial.settings)
        metrics = {"cv_accuracy": trial.accuracy, "cv_deviation": trial.deviation}
        runs.append(named_run(spark, f"trial_{trial_no}", params, metrics))
        is_best = trial is best_trial
        tuned_params = (trial.settings.stem_length, trial.settings.smoothing)
        rows.append(
            (
                trial_no,
                *tuned_params,
                *metrics.values(),
                is_best,
                held_out_accuracy if is_best else None,
            )
        )
    _log_runs(output_dir, *runs)
    return spark.createDataFrame(
        rows,
        """trial_no int, stem_length int, smoothing double, cv_accuracy double, cv_deviation double, is_best boolean,
        held_out_accuracy double""",
    )


def distill_sentiment(
    archive: DataFrame, output_dir: str, test_period: timedelta = TEST_PERIOD
) -> DataFrame:
    """Distill a lightweight scorer from full posts and their stored labels; return predictions for the test period."""
    snapshots = get_latest_snapshots(
        archive,
        scoring_text().alias("text"),
        col("sentiment_label").alias("label"),
        "written_at",
    )
    posts = materialize(snapshots.filter(col("label") != NEUTRAL))
    is_test = _is_recent(archive, "written_at", test_period)
    model = text_classifier.train(
        posts.filter(~is_test), Hyperparameters(max_tokens=NO_TOKEN_LIMIT)
    )
    _save_and_evaluate(model, posts.filter(is_test), output_dir)
    return model.classify(posts.filter(is_test), col("text"))


@scratch_scope()
def evaluate_scorers(
    labeled: DataFrame, scorers: Sequence[Scorer], output_dir: str
) -> DataFrame:
    """Evaluate existing scorers against manual labels, log a run for each, and write and return the ``report``."""
    report = write_report(evaluate(labeled, scorers), f"{output_dir}/report")
    metrics = {scorer.name: {} for scorer in scorers}
    for row in report.take(2 * len(scorers)):
        metrics[row.scorer] |= {
            name: row[name] for name in ("accuracy", "auc", "calibration_error")
        }
        metrics[row.scorer] |= {
            f"{name}_{row.label.lower()}": row[f"label_{name}"]
            for name in ("recall", "precision")
        }
    spark = labeled.sparkSession
    runs = (
        named_run(spark, f"evaluation_{name}", {"model_name": name}, metrics[name])
        for name in metrics
    )
    _log_runs(output_dir, *runs)
    return report


def train_front_page(
    entities: DataFrame,
    archive: DataFrame,
    output_dir: str,
    test_period: timedelta = TEST_PERIOD,
) -> DataFrame:
    """Train on point-in-time features of older entity rows; return the test period's rows with ``probability``."""
    features = materialize(
        get_historical_features(entities, archive, POST_FEATURES_AS_FETCHED)
    )
    is_test = _is_recent(entities, "event_timestamp", test_period)
    model = front_page.train(features.filter(~is_test))
    model.write().save(model_path(output_dir))

    predictions = front_page.predict(model, features.filter(is_test))
    eval_df = predictions.filter(col("has_features") & col("front_page").isin(0, 1))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="front_page"
    ).evaluate(eval_df)
    params = {"model_name": "front_page", "regularization": model.getRegParam()}
    _log_runs(
        output_dir,
        named_run(entities.sparkSession, "training", params, {"held_out_auc": auc}),
    )
    return predictions
