"""The sentiment scorer base class, and an implementation for models that run in Python workers."""

import hashlib
import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exp,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from threadtone.functions.posts import scoring_text
from threadtone.functions.statistics import rounded_ratio
from threadtone.functions.text import is_blank
from threadtone.schemas import NEGATIVE, NEUTRAL, POSITIVE, SENTIMENT_FIELDS

SCORE_DECIMALS = 4

# The model name that archived batches are tracked under.
PRETRAINED_MODEL = "distilbert-base-uncased-finetuned-sst-2-english"

# Takes a batch of inputs and returns the log-odds of POSITIVE for each.
Model = Callable[[pa.Array], np.ndarray]


class Scorer(ABC):
    """Base class for scorers that assign each text a ``sentiment_label`` and a confidence, ``sentiment_score``.

    Null or blank texts are NEUTRAL with confidence 0. Scorers with the same ``fingerprint`` give identical results.
    """

    name: str
    fingerprint: str

    @abstractmethod
    def score(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the two sentiment columns for ``text`` to ``df``, overwriting them if present."""

    def score_posts(self, posts: DataFrame) -> DataFrame:
        """Score each post's body, falling back to its title."""
        return self.score(posts, scoring_text())

    def score_lists(self, df: DataFrame, texts_col: str) -> DataFrame:
        """Replace the array ``texts_col`` with ``results``, each text with its sentiment. Rows must be distinct."""
        other_cols = [name for name in df.columns if name != texts_col]
        exploded = df.select(
            *other_cols,
            col(texts_col).isNotNull().alias("has_list"),
            posexplode_outer(texts_col).alias("position", "text")
        )
        indexed_result = struct(
            "position", struct("text", *SENTIMENT_FIELDS).alias("result")
        )
        sorted_results = sort_array(
            collect_list(when(col("position").isNotNull(), indexed_result))
        )
        return (
            self.score(exploded, col("text"))
            .groupBy(*other_cols, "has_list")
            .agg(when(col("has_list"), sorted_results["result"]).alias("results"))
            .drop("has_list")
        )


def digest(*parts: object) -> str:
    """Return a SHA-256 fingerprint of plain Python values."""
    hashes = (hashlib.sha256(pickle.dumps(part, protocol=4)).digest() for part in parts)
    return hashlib.sha256(b"".join(hashes)).hexdigest()


def sum_per_list(indices: pa.ListArray, values: np.ndarray) -> np.ndarray:
    """For each list in ``indices``, sum the ``values`` at those indices."""
    row_ids = np.repeat(
        np.arange(len(indices)), indices.value_lengths().fill_null(0).to_numpy()
    )
    return np.bincount(
        row_ids, weights=values[indices.flatten().to_numpy()], minlength=len(indices)
    ).astype(float)


def _sentiment_columns(logit: Column) -> dict[str, Column]:
    return {
        "sentiment_label": when(logit >= 0, POSITIVE)
        .when(logit < 0, NEGATIVE)
        .otherwise(NEUTRAL),
        "sentiment_score": coalesce(
            rounded_ratio(lit(1), 1 + exp(-F.abs(logit)), SCORE_DECIMALS), lit(0.0)
        ),
    }


def with_sentiment(df: DataFrame, log_odds: Column) -> DataFrame:
    """Add sentiment columns from a binary classifier's log-odds of POSITIVE, which are null for blank texts."""
    return (
        df.withColumn("log_odds", log_odds)
        .withColumns(_sentiment_columns(col("log_odds")))
        .drop("log_odds")
    )


def _null_if_blank(text: Column) -> Column:
    return when(~is_blank(text), text)


class ModelScorer(Scorer):
    """Scores Arrow batches with any binary classifier.

    ``parameters`` must be plain data and are broadcast; the caller must check their size. Each Python worker calls
    ``load_model`` on them lazily, at its first non-blank text, and caches the model for later tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        parameters: Any,
        load_model: Callable[[Any], Model],
    ):
        self.name = name
        parts = (
            chain.from_iterable(sorted(parameters.items()))
            if isinstance(parameters, dict)
            else [parameters]
        )
        self.fingerprint = digest(name, *parts)
        broadcast_state = spark.sparkContext.broadcast({"parameters": parameters})

        def get_model() -> Model:
            if "model" not in broadcast_state.value:
                broadcast_state.value["model"] = load_model(
                    broadcast_state.value["parameters"]
                )
            return broadcast_state.value["model"]

        def predict_batch(inputs: pa.Array) -> pa.Array:
            null_mask = inputs.is_null().to_numpy(zero_copy_only=False)
            logits = np.zeros(len(inputs))
            if not null_mask.all():
                logits[~null_mask] = get_model()(inputs.drop_null())
            return pa.array(logits, mask=null_mask)

        self._loaded_model = get_model
        self._evaluate = predict_batch

    def score(self, df: DataFrame, text: Column) -> DataFrame:
        predict_batch = self._evaluate

        @arrow_udf("double")
        def log_odds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(predict_batch, batches)

        return with_sentiment(df, log_odds(_null_if_blank(text)))

    def score_lists(self, df: DataFrame, texts_col: str) -> DataFrame:
        predict_batch = self._evaluate

        @arrow_udf("array<double>")
        def log_odds(text_lists: pa.Array) -> pa.Array:
            offsets = np.append(
                0, np.cumsum(text_lists.value_lengths().fill_null(0).to_numpy())
            ).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, predict_batch(text_lists.flatten())
            )

        def build_result(text: Column, logit: Column) -> Column:
            return struct(
                text.alias("text"),
                *(
                    value.alias(name)
                    for name, value in _sentiment_columns(logit).items()
                )
            )

        scored = df.withColumn(
            "results", log_odds(transform(texts_col, _null_if_blank))
        )
        return scored.withColumn(
            "results", zip_with(texts_col, "results", build_result)
        ).drop(texts_col)
