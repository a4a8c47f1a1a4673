"""Queries that train models and evaluate them on held-out data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadtone.jobs import training
from threadtone.models.joint_drift import joint_drift
from threadtone.models.text_classifier import TextClassifier
from threadtone.schemas import SENTIMENT_FIELDS
from threadtone.sources.storage import create_scratch_dir
from threadtone.sources.tables import read_table, stream_table
from threadtone.streaming.posts import ArchiveScoringJob


def learned_sentiment_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model on labelled sentences and return its predictions on the held-out set."""
    predictions = training.train_sentiment(
        read_table(spark, data_dir, "labeled_texts"), create_scratch_dir(spark, "model")
    )
    return predictions.select("text_id", "label", *SENTIMENT_FIELDS)


def learned_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a sentiment model, then use it to score the archive as a stream."""
    output_dir = create_scratch_dir(spark, "model")
    training.train_sentiment(read_table(spark, data_dir, "labeled_texts"), output_dir)
    model = TextClassifier.load(spark, training.model_path(output_dir))
    job = ArchiveScoringJob(
        stream_table(spark, data_dir, "post_archive"), model, output_dir
    )
    job.catch_up()
    return job.scores.read()


def learned_sentiment_distill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distill a lightweight model from the stored labels and return its predictions for the most recent posts."""
    predictions = training.distill_sentiment(
        read_table(spark, data_dir, "post_archive"), create_scratch_dir(spark, "model")
    )
    return predictions.select(
        "id", col("label").alias("stored_label"), *SENTIMENT_FIELDS
    )


def learned_sentiment_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the sentiment model's hyperparameters with cross-validation and return the trial results."""
    return training.tune_sentiment(
        read_table(spark, data_dir, "labeled_texts"), create_scratch_dir(spark, "model")
    )


def learned_feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a front-page classifier and return its predicted probabilities for the most recent entity rows."""
    entities, archive = (
        read_table(spark, data_dir, name)
        for name in ("feature_requests", "post_archive")
    )
    predictions = training.train_front_page(
        entities, archive, create_scratch_dir(spark, "model")
    )
    return predictions.select(
        "entity_row_id", "front_page", "has_features", "probability"
    )


def learned_joint_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure multivariate drift by how well a classifier on all monitored features separates each day from day one."""
    return joint_drift(read_table(spark, data_dir, "post_archive"))
