"""Approximate queries with bounded error, for data volumes where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.operators import sketches
from threadtone.sources.tables import read_table


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per route, for each day and for the whole period."""
    return sketches.latency_quantiles(read_table(spark, data_dir, "request_log"))


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posts and authors per day and per trailing week, to size the cache and the online table."""
    return sketches.distinct_posts(read_table(spark, data_dir, "post_archive"))


def approx_rolling_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's drift from the preceding week."""
    return sketches.rolling_drift(read_table(spark, data_dir, "post_archive"))


def approx_hot_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: post paths that account for at least 1% of a day's lookups."""
    return sketches.hot_posts(read_table(spark, data_dir, "request_log"))
