"""Reports on the sentiment stored in the post archive."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.operators import sentiment_reports
from threadtone.sources.tables import read_table


def sentiment_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly sentiment distribution of posts, with a rolling 24-hour share."""
    return sentiment_reports.sentiment_by_hour(
        read_table(spark, data_dir, "post_archive")
    )


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post counts, sentiment, post scores and comment counts by author."""
    return sentiment_reports.sentiment_per_author(
        read_table(spark, data_dir, "post_archive")
    )


def site_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment and post scores by linked site."""
    return sentiment_reports.sentiment_per_site(
        read_table(spark, data_dir, "post_archive")
    )


def top_posts_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten positive and top ten negative posts per day, ranked by post score."""
    return sentiment_reports.top_posts(read_table(spark, data_dir, "post_archive"))


def trending_term_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms per day by growth over the previous week, with the sentiment of their posts."""
    return sentiment_reports.trending_terms(read_table(spark, data_dir, "post_archive"))
