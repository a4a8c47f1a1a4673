"""Evaluate sentiment scorers against hand-labelled ground truth."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, try_divide, when

from threadtone.models.scorer import SCORE_DECIMALS, Scorer
from threadtone.schemas import NEGATIVE, NEUTRAL, POSITIVE, SENTIMENT_FIELDS
from threadtone.sources.storage import materialize


def evaluate(texts: DataFrame, scorers: Sequence[Scorer]) -> DataFrame:
    """Compute each scorer's per-label recall and precision, and overall accuracy, ``auc`` and ``calibration_error``.

    Each text is scored once per scorer. Confidences have four decimals, so the metrics use a small table of counts.
    """
    labelled = texts.filter(col("label").isin(POSITIVE, NEGATIVE)).select(
        "text", "label"
    )
    scored = (
        scorer.score(labelled, col("text")).withColumn("scorer", lit(scorer.name))
        for scorer in scorers
    )
    counts = materialize(
        reduce(DataFrame.unionByName, scored)
        .groupBy("scorer", "label", *SENTIMENT_FIELDS)
        .count()
    )
    fraction_correct = _rows(col("sentiment_label") == col("label")) / F.sum("count")
    recall_by_label = counts.groupBy("scorer", "label").agg(
        F.sum("count").alias("texts"),
        _rows(col("sentiment_label") == NEUTRAL).alias("neutral"),
        fraction_correct.alias("label_recall"),
    )
    precision_by_label = (
        counts.groupBy("scorer", "sentiment_label")
        .agg(fraction_correct)
        .toDF("scorer", "label", "label_precision")
    )
    return (
        recall_by_label.join(precision_by_label, ["scorer", "label"], "left")
        .join(
            counts.groupBy("scorer").agg(fraction_correct.alias("accuracy")), "scorer"
        )
        .join(_auc(counts), "scorer")
        .join(_calibration_error(counts), "scorer", "left")
    )


def _rows(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))


def _auc(counts: DataFrame) -> DataFrame:
    signed_score = when(col("sentiment_label") == NEGATIVE, -1).otherwise(1) * col(
        "sentiment_score"
    )
    negatives_below = (
        F.sum("negatives").over(Window.partitionBy("scorer").orderBy("rank"))
        - col("negatives") / 2
    )
    return (
        counts.groupBy("scorer", signed_score.alias("rank"))
        .agg(
            _rows(col("label") == POSITIVE).alias("positives"),
            _rows(col("label") == NEGATIVE).alias("negatives"),
        )
        .withColumn("wins", negatives_below * col("positives"))
        .groupBy("scorer")
        .agg(
            try_divide(
                F.sum("wins"), F.sum("positives").cast("double") * F.sum("negatives")
            ).alias("auc")
        )
    )


def _calibration_error(counts: DataFrame) -> DataFrame:
    confidence = col("sentiment_score")
    confidence_bin = least(
        floor(confidence.cast(f"decimal(5, {SCORE_DECIMALS})") * 10), lit(9)
    )
    bin_error = F.abs(
        _rows(col("sentiment_label") == col("label")) - F.sum(confidence * col("count"))
    )
    return (
        counts.filter(col("sentiment_label") != NEUTRAL)
        .groupBy("scorer", confidence_bin)
        .agg(bin_error.alias("gap"), F.sum("count").alias("rows"))
        .groupBy("scorer")
        .agg((F.sum("gap") / F.sum("rows")).alias("calibration_error"))
    )
