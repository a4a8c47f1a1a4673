"""Derived columns for posts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, lit, nullif, regexp_extract, when

from threadtone.functions.text import ascii_lower
from threadtone.schemas import LABELS


def has_text() -> Column:
    """Check whether the post has a non-empty body. A whitespace-only body counts as non-empty."""
    return col("text").isNotNull() & (col("text") != "")


def post_type() -> Column:
    """Return ``self`` for a post with a body, otherwise ``link``."""
    return when(has_text(), "self").otherwise("link")


def scoring_text() -> Column:
    """Return the text to score for sentiment: the post's body, falling back to its title."""
    return when(has_text(), col("text")).otherwise(col("title"))


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host of an http(s) URL without user info, port or leading ``www.``; null if no match."""
    host = regexp_extract(url, r"\A(?i:https?)://(?:[^/?#]*@)?(?i:www\.)?([^/?#:]*)", 1)
    return nullif(ascii_lower(host), lit(""))


def label_counts() -> list[Column]:
    """Return aggregates named ``positive``, ``negative`` and ``neutral`` that count rows by label."""
    return [
        count_if(col("sentiment_label") == label).alias(label.lower())
        for label in LABELS
    ]
