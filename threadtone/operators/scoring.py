"""Model input preparation and model comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    col,
    count,
    inline,
    lit,
    size,
    struct,
    when,
)

from threadtone.functions.posts import has_text, scoring_text
from threadtone.functions.text import MAX_TOKENS, split_words
from threadtone.models.scorer import Scorer
from threadtone.operators.latest import get_latest_snapshots


def with_model_input(posts: DataFrame, max_words: int = MAX_TOKENS) -> DataFrame:
    """Add ``input_text``, truncated to ``max_words``, with its source, word count, and blank and truncated flags."""
    word_count = size("words")
    input_cols = {
        "source": when(has_text(), "text").otherwise("title"),
        "word_count": word_count,
        "blank": word_count == 0,
        "truncated": word_count > max_words,
        "input_text": array_join(F.slice("words", 1, max_words), " "),
    }
    return (
        posts.withColumn("words", split_words(scoring_text()))
        .withColumns(input_cols)
        .drop("words")
    )


def scorer_agreement(archive: DataFrame, scorers: Sequence[Scorer]) -> DataFrame:
    """Compute each scorer's confusion matrix against the stored labels, using the latest snapshot of each post."""
    posts = get_latest_snapshots(
        archive,
        scoring_text().alias("input"),
        col("sentiment_label").alias("stored_label"),
        col("sentiment_score").alias("stored_score"),
    )
    prediction_cols = [f"verdict_{index}" for index in range(len(scorers))]
    for scorer, col_name in zip(scorers, prediction_cols):
        prediction = struct(
            lit(scorer.name).alias("scorer"),
            col("sentiment_label").alias("new_label"),
            col("sentiment_score").alias("new_score"),
        )
        posts = scorer.score(posts, col("input")).withColumn(col_name, prediction)
    share = col("posts") / F.sum("posts").over(
        Window.partitionBy("scorer", "stored_label")
    )
    group_cols = ["scorer", "stored_label", "new_label"]
    return (
        posts.select("stored_label", "stored_score", inline(array(*prediction_cols)))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("posts"),
            avg("stored_score").alias("avg_stored_score"),
            avg("new_score").alias("avg_new_score"),
        )
        .select(
            *group_cols,
            "posts",
            share.alias("share"),
            "avg_stored_score",
            "avg_new_score",
        )
    )
