"""Sentiment reports by time, author and site. Archived posts are deduplicated to their latest snapshot."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    length,
    lit,
    nullif,
    row_number,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from threadtone.functions.posts import label_counts, url_host
from threadtone.functions.text import NO_TOKEN_LIMIT, letter_tokens
from threadtone.functions.times import HOUR, time_bucket, utc_day, utc_hour
from threadtone.operators.latest import get_latest_snapshots
from threadtone.schemas import LABELS, NEGATIVE, NEUTRAL, POSITIVE, SENTIMENT_FIELDS


def _has_label(label: str) -> Column:
    return col("sentiment_label") == label


def sentiment_by_hour(archive: DataFrame) -> DataFrame:
    """Compute post count, share, mean confidence and trailing 24-hour share by creation hour and label."""
    label_aggs = [
        struct(
            lit(label).alias("sentiment_label"),
            count_if(_has_label(label)).alias("posts"),
            avg(when(_has_label(label), col("sentiment_score"))).alias(
                "avg_confidence"
            ),
        )
        for label in LABELS
    ]
    hourly_stats = (
        get_latest_snapshots(archive, "created_at", *SENTIMENT_FIELDS)
        .groupBy(utc_hour("created_at").alias("hour_start"))
        .agg(count("*").alias("all_posts"), array(*label_aggs).alias("labels"))
        .select("hour_start", "all_posts", inline("labels"))
    )
    window_24h = (
        Window.partitionBy("sentiment_label")
        .orderBy(time_bucket("hour_start", HOUR))
        .rangeBetween(-23, 0)
    )
    return hourly_stats.select(
        "hour_start",
        "sentiment_label",
        "posts",
        (col("posts") / col("all_posts")).alias("share"),
        "avg_confidence",
        (F.sum("posts").over(window_24h) / F.sum("all_posts").over(window_24h)).alias(
            "share_24h"
        ),
    )


def sentiment_per_author(archive: DataFrame) -> DataFrame:
    """Aggregate post count, sentiment distribution, score and comments for each known author."""
    return (
        get_latest_snapshots(
            archive, "author", "score", "num_comments", "created_at", *SENTIMENT_FIELDS
        )
        .filter(col("author") != "")
        .groupBy("author")
        .agg(
            count("*").alias("posts"),
            *label_counts(),
            avg(
                _has_label(POSITIVE).cast("int") - _has_label(NEGATIVE).cast("int")
            ).alias("net_sentiment"),
            avg("sentiment_score").alias("avg_confidence"),
            F.sum("score").alias("total_score"),
            F.sum("num_comments").alias("total_comments"),
            F.max("created_at").alias("last_post_at"),
        )
    )


def sentiment_per_site(archive: DataFrame) -> DataFrame:
    """Aggregate sentiment and post scores by linked site."""
    return (
        get_latest_snapshots(
            archive, url_host("url").alias("site"), "author", "score", "sentiment_label"
        )
        .dropna(subset="site")
        .groupBy("site")
        .agg(
            count("*").alias("posts"),
            count_distinct(nullif("author", lit(""))).alias("authors"),
            avg(_has_label(POSITIVE).cast("int")).alias("positive_share"),
            avg(_has_label(NEGATIVE).cast("int")).alias("negative_share"),
            avg("score").alias("avg_post_score"),
        )
    )


def top_posts(archive: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's highest-scoring positive and negative posts. Spark applies the limit before the shuffle."""
    rank_window = Window.partitionBy("day", "sentiment_label").orderBy(
        desc("score"), desc("sentiment_score"), "id"
    )
    return (
        get_latest_snapshots(
            archive,
            utc_day("created_at").alias("day"),
            "title",
            "score",
            *SENTIMENT_FIELDS,
        )
        .filter(~_has_label(NEUTRAL))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "day", "sentiment_label", "place", "id", "title", "score", "sentiment_score"
        )
    )


def trending_terms(
    archive: DataFrame, top_n: int = 20, min_posts: int = 5, lookback_days: int = 7
) -> DataFrame:
    """Return each day's fastest-growing terms, with the sentiment of the posts that contain them.

    A term is a sequence of three or more ASCII letters in the untruncated title or text, counted once per post.
    ``growth`` is the day's post count / (daily mean over the previous ``lookback_days`` + 1). The add-one smoothing
    keeps growth finite for new terms.
    """
    tokens = letter_tokens(concat_ws(" ", "title", "text"), NO_TOKEN_LIMIT)
    terms = explode(F.filter(array_distinct(tokens), lambda token: length(token) >= 3))
    lookback_window = (
        Window.partitionBy("term")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    rank_window = Window.partitionBy("day").orderBy(
        desc("growth"), desc("posts"), "term"
    )
    net_sentiment = ((col("positive") - col("negative")) / col("posts")).alias(
        "net_sentiment"
    )
    return (
        get_latest_snapshots(
            archive,
            utc_day("created_at").alias("day"),
            "title",
            "text",
            "sentiment_label",
        )
        .withColumn("term", terms)
        .groupBy("day", "term")
        .agg(count("*").alias("posts"), *label_counts())
        .withColumn("prior_posts", zeroifnull(F.sum("posts").over(lookback_window)))
        .filter(col("posts") >= min_posts)
        .withColumn(
            "growth",
            lookback_days * col("posts") / (col("prior_posts") + lookback_days),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "day",
            "place",
            "term",
            "posts",
            "prior_posts",
            "growth",
            "positive",
            "negative",
            net_sentiment,
        )
    )


def daily_volume(archive: DataFrame) -> DataFrame:
    """Aggregate message count, distinct posts and mean scores by fetch date and label, without deduplicating."""
    return archive.groupBy(utc_day("fetched_at").alias("day"), "sentiment_label").agg(
        count("*").alias("messages"),
        count_distinct("id").alias("posts"),
        avg("sentiment_score").alias("avg_confidence"),
        avg("score").alias("avg_post_score"),
    )
