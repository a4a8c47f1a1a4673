"""Sentiment scoring of the post archive with pretrained models."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.functions.posts import scoring_text
from threadtone.jobs.training import evaluate_scorers
from threadtone.models.lexicon import LexiconScorer
from threadtone.models.scorer import Scorer
from threadtone.models.subword import SubwordScorer
from threadtone.operators import scoring
from threadtone.schemas import SENTIMENT_FIELDS
from threadtone.sources.storage import create_scratch_dir
from threadtone.sources.tables import read_table


def load_lexicon_scorer(spark: SparkSession, data_dir: str) -> LexiconScorer:
    """Load the lexicon scorer from ``data_dir``."""
    return LexiconScorer(read_table(spark, data_dir, "sentiment_lexicon"))


def load_subword_scorer(spark: SparkSession, data_dir: str) -> SubwordScorer:
    """Load the subword scorer from ``data_dir``."""
    return SubwordScorer(read_table(spark, data_dir, "model_pieces"))


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_archive", spread=True)


def _score_archive(spark: SparkSession, data_dir: str, scorer: Scorer) -> DataFrame:
    return scorer.score_posts(_read_archive(spark, data_dir)).select(
        "row_id", "id", *SENTIMENT_FIELDS
    )


def model_input_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input text for each archive row."""
    inputs_df = scoring.with_model_input(_read_archive(spark, data_dir))
    return inputs_df.select(
        "row_id", "source", "word_count", "blank", "truncated", "input_text"
    )


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each archive row with the sentiment lexicon."""
    return _score_archive(spark, data_dir, load_lexicon_scorer(spark, data_dir))


def subword_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each archive row into subwords, truncated to the model's maximum sequence length."""
    tokenized_df = load_subword_scorer(spark, data_dir).with_pieces(
        _read_archive(spark, data_dir), scoring_text()
    )
    return tokenized_df.select(
        "row_id", "piece_count", "unknown_count", "pieces", "truncated"
    )


def model_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each archive row with the subword model."""
    return _score_archive(spark, data_dir, load_subword_scorer(spark, data_dir))


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lexicon and subword predictions with the stored labels."""
    scorers = [
        load_lexicon_scorer(spark, data_dir),
        load_subword_scorer(spark, data_dir),
    ]
    return scoring.scorer_agreement(
        read_table(spark, data_dir, "post_archive"), scorers
    )


def model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate precision, recall, AUC and calibration of both pretrained scorers on manually labeled texts."""
    scorers = [
        load_lexicon_scorer(spark, data_dir),
        load_subword_scorer(spark, data_dir),
    ]
    labeled_df = read_table(spark, data_dir, "labeled_texts", spread=True)
    return evaluate_scorers(
        labeled_df, scorers, create_scratch_dir(spark, "evaluation")
    )
