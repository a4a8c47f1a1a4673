"""A binary sentiment classifier trained on Spark.

Uses naive Bayes over hashed words and word stems, so inflected forms share a feature. Training is a single
aggregation into a fixed number of buckets, so the model size does not grow with the data. Counts are additive,
so cross-validation fits every fold and smoothing value from one pass by subtracting the held-out fold's counts.
"""

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    pmod,
    transform,
    when,
)

from threadtone.functions.text import MAX_TOKENS, is_blank, letter_tokens
from threadtone.models.scorer import Scorer, digest, sum_per_list, with_sentiment
from threadtone.operators.validation import evaluate_once
from threadtone.schemas import NEGATIVE, POSITIVE
from threadtone.sources.storage import write_parquet

_HASH_BUCKETS = 1 << 18
# Every text has this extra bucket, so its counts are the class sizes and its weight is the prior.
_PRIOR_INDEX = _HASH_BUCKETS
_VECTOR_SIZE = _HASH_BUCKETS + 1


@dataclass(frozen=True)
class Hyperparameters:
    """Naive Bayes hyperparameters.

    The first ``stem_length`` letters of each word form a second feature (0 disables it). ``smoothing`` is added to
    every count. Texts are truncated to ``max_tokens`` for both training and inference.
    """

    stem_length: int = 6
    smoothing: float = 2.0
    max_tokens: int = MAX_TOKENS


SEARCH_SPACE = tuple(
    Hyperparameters(stem_length, smoothing)
    for stem_length in (0, 6)
    for smoothing in (0.5, 2.0, 8.0)
)


@dataclass(frozen=True)
class Trial:
    """Cross-validation result for one candidate: the mean and standard deviation of accuracy across folds."""

    settings: Hyperparameters
    accuracy: float
    deviation: float


class TextClassifier(Scorer):
    """A fitted model with one weight per hash bucket. A text's log-odds are the sum of its bucket weights."""

    name = "naive_bayes"

    def __init__(
        self, spark: SparkSession, params: Hyperparameters, weights: np.ndarray
    ):
        self.settings = params
        self.fingerprint = digest(
            self.name, *map(float, astuple(params)), weights.tobytes()
        )
        self._spark, self._weights = spark, weights
        self._log_odds = _make_weight_sum_udf(spark, weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load the model saved at ``path``."""
        record = spark.read.parquet(path).first().asDict()
        weights = np.array(record.pop("weights"))
        return cls(spark, Hyperparameters(**record), weights)

    def save(self, path: str) -> None:
        """Save the hyperparameters and weights as one Parquet row. An existing model is never overwritten."""
        table = pa.Table.from_pylist(
            [asdict(self.settings) | {"weights": self._weights}]
        )
        write_parquet(self._spark.createDataFrame(table), path)

    def score(self, df: DataFrame, text: Column) -> DataFrame:
        return self._predict(df, when(~is_blank(text), text))

    def classify(self, df: DataFrame, text: Column) -> DataFrame:
        """Like ``score``, but assign blank texts the majority class instead of NEUTRAL."""
        return self._predict(df, coalesce(text, lit("")))

    def _predict(self, df: DataFrame, text: Column) -> DataFrame:
        tokenized = evaluate_once(
            df, "tokens", letter_tokens(text, self.settings.max_tokens)
        )
        return with_sentiment(
            tokenized, self._log_odds(_token_buckets(self.settings.stem_length))
        ).drop("tokens")


def filter_trainable_examples(examples: DataFrame) -> DataFrame:
    """Keep rows with non-blank ``text`` and a POSITIVE or NEGATIVE ``label``."""
    return examples.filter(
        col("label").isin(POSITIVE, NEGATIVE) & ~is_blank(col("text"))
    )


def train(
    examples: DataFrame, params: Hyperparameters = Hyperparameters()
) -> TextClassifier:
    """Fit a model to examples with ``text`` and ``label`` columns."""
    (counts,) = _count_by_bucket(
        _assign_folds(examples, 1, params.max_tokens), params.stem_length, 1
    )
    return TextClassifier(
        examples.sparkSession, params, _weights(counts, params.smoothing)
    )


def tune(
    examples: DataFrame,
    candidates: Sequence[Hyperparameters] = SEARCH_SPACE,
    folds: int = 3,
) -> tuple[TextClassifier, list[Trial]]:
    """Cross-validate every candidate and return the best model, fitted to all examples, along with all trials.

    Ties go to the first candidate. The examples are scanned once per stem length for counting, and once more to
    evaluate all candidates together.
    """
    if len({params.max_tokens for params in candidates}) != 1:
        raise ValueError("the candidates must share one value of max_tokens")
    spark, df = examples.sparkSession, _assign_folds(
        examples, folds, candidates[0].max_tokens
    )
    counts = {
        length: _count_by_bucket(df, length, folds)
        for length in {params.stem_length for params in candidates}
    }
    for length in counts:
        fold_buckets = transform(
            _token_buckets(length), lambda bucket: bucket + col("fold") * _VECTOR_SIZE
        )
        df = evaluate_once(df, f"buckets_{length}", fold_buckets)

    def build_accuracy_agg(params: Hyperparameters) -> Column:
        fold_counts = counts[params.stem_length]
        weights = [
            _weights(fold_counts.sum(axis=0) - held_out, params.smoothing)
            for held_out in fold_counts
        ]
        log_odds = _make_weight_sum_udf(spark, np.concatenate(weights))(
            f"buckets_{params.stem_length}"
        )
        return avg(((log_odds >= 0) == col("is_positive")).cast("int"))

    fold_accuracies = (
        df.groupBy("fold")
        .agg(*map(build_accuracy_agg, candidates))
        .drop("fold")
        .take(folds)
    )
    cv_scores = np.array(fold_accuracies or [[0.0] * len(candidates)]).T
    trials = [
        Trial(params, float(scores.mean()), float(scores.std()))
        for params, scores in zip(candidates, cv_scores)
    ]
    best = max(trials, key=lambda trial: trial.accuracy).settings
    return (
        TextClassifier(
            spark, best, _weights(counts[best.stem_length].sum(axis=0), best.smoothing)
        ),
        trials,
    )


def _assign_folds(examples: DataFrame, folds: int, max_tokens: int) -> DataFrame:
    """Assign folds by token hash, so duplicate texts cannot leak between training and validation."""
    return evaluate_once(
        filter_trainable_examples(examples),
        "tokens",
        letter_tokens(col("text"), max_tokens),
    ).select(
        "tokens",
        (col("label") == POSITIVE).alias("is_positive"),
        pmod(F.hash("tokens"), folds).alias("fold"),
    )


def _token_buckets(stem_length: int) -> Column:
    """Return the distinct hash buckets of the ``tokens`` column, including the prior bucket."""
    hashed = [transform("tokens", lambda word: pmod(F.hash(word), _HASH_BUCKETS))]
    if stem_length:
        length = lit(stem_length)
        hashed.append(
            transform(
                "tokens",
                lambda word: pmod(F.hash(left(word, length), length), _HASH_BUCKETS),
            )
        )
    return array_distinct(concat(lit([_PRIOR_INDEX]), *hashed))


def _count_by_bucket(df: DataFrame, stem_length: int, folds: int) -> np.ndarray:
    """Count texts by fold, class and bucket. The result size depends on the bucket count, not the data volume."""
    counts_df = (
        df.select(
            "fold",
            col("is_positive").cast("int"),
            explode(_token_buckets(stem_length)).alias("bucket"),
        )
        .groupBy("fold", "is_positive", "bucket")
        .count()
    )
    *indices, text_counts = (
        column.to_numpy() for column in counts_df.toArrow().columns
    )
    counts = np.zeros((folds, 2, _VECTOR_SIZE))
    counts[tuple(indices)] = text_counts
    return counts


def _weights(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute each bucket's log-odds of POSITIVE. Buckets unseen in training get zero weight."""
    likelihoods = counts + smoothing
    likelihoods[:, :_PRIOR_INDEX] /= likelihoods[:, :_PRIOR_INDEX].sum(
        axis=1, keepdims=True
    )
    return np.where(counts.any(axis=0), np.log(likelihoods[1] / likelihoods[0]), 0.0)


def _make_weight_sum_udf(spark: SparkSession, weights: np.ndarray):
    """Create a UDF that sums the ``weights`` for each list of buckets, returning null for a null list."""
    broadcast_weights = spark.sparkContext.broadcast(weights)

    @arrow_udf("double")
    def sum_weights(buckets: pa.Array) -> pa.Array:
        return pa.array(
            sum_per_list(buckets, broadcast_weights.value),
            mask=buckets.is_null().to_numpy(False),
        )

    return sum_weights
