"""Request rates and latency quantiles across all servers, computed from scraped cumulative counters."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, struct, when

from threadtone.functions.times import time_bucket_start
from threadtone.operators.running import RunningAggregate, timestamp_block

REQUEST_COUNTER = "api_request_count_total"
LATENCY_BUCKETS = "api_request_latency_seconds_bucket"
RATE_WINDOW = timedelta(minutes=5)

_PANEL_KEY = ["window_start", "endpoint", "method"]


def counter_increases(
    samples: DataFrame, metric: str, labels: Sequence[str], window: timedelta
) -> DataFrame:
    """Return the ``increase`` and ``window_start`` of each ``metric`` sample, excluding the first in each series.

    A decrease indicates a counter reset (``is_reset``), so the increase is measured from zero. Duplicate samples
    share a timestamp with the preceding sample and are filtered out without an extra shuffle.
    """
    reading = col("reading")
    prev_reading = col("previous.reading")
    readings = samples.filter((col("metric") == metric) & reading.isNotNull()).select(
        "series_id",
        "scraped_at",
        reading,
        *labels,
        time_bucket_start("scraped_at", window).alias("window_start"),
    )
    prev_sample_agg = RunningAggregate(
        "previous",
        F.max,
        struct("scraped_at", reading),
        by=["series_id"],
        order=["scraped_at"],
        block=col("window_start"),
        fine_block=timestamp_block("scraped_at"),
        include_current=False,
    )
    lagged_df = prev_sample_agg.add_to(readings, may_drop_copies=True)
    return lagged_df.filter(col("previous.scraped_at") < col("scraped_at")).select(
        "window_start",
        *labels,
        (reading < prev_reading).alias("is_reset"),
        when(reading < prev_reading, reading)
        .otherwise(reading - prev_reading)
        .alias("increase"),
    )


def request_rate(samples: DataFrame, window: timedelta = RATE_WINDOW) -> DataFrame:
    """Aggregate requests, failures, counter resets and requests per second by window, endpoint and method."""
    return (
        counter_increases(
            samples, REQUEST_COUNTER, ["endpoint", "method", "status_code"], window
        )
        .groupBy(*_PANEL_KEY)
        .agg(
            F.sum("increase").alias("requests"),
            F.sum(when(col("status_code") >= 400, col("increase")).otherwise(0)).alias(
                "failed"
            ),
            count_if("is_reset").alias("resets"),
            (F.sum("increase") / window.total_seconds()).alias("request_rate"),
        )
    )


def latency_percentile(
    samples: DataFrame, percentile: int = 95, window: timedelta = RATE_WINDOW
) -> DataFrame:
    """Estimate a latency percentile per window, endpoint and method by interpolating within its histogram bucket.

    Missed scrapes can leave a bucket's count below the previous bucket's, so counts are first made non-decreasing.
    If the percentile falls in the +Inf bucket, the highest finite bound is returned.
    """
    le = col("le")
    bound = col("bound")
    count = col("count")
    infinity = float("inf")
    parsed_bound = when(le == "+Inf", infinity).when(
        le.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), le.try_cast("double")
    )
    histogram_window = Window.partitionBy(*_PANEL_KEY)
    bucket_window = histogram_window.orderBy(bound)
    buckets = (
        counter_increases(
            samples, LATENCY_BUCKETS, ["endpoint", "method", "le"], window
        )
        .groupBy(*_PANEL_KEY, parsed_bound.alias("bound"))
        .agg(F.sum("increase").alias("count"))
        .dropna(subset="bound")
        .withColumn("count", F.max(count).over(bucket_window))
        .withColumns(
            {
                "lower_bound": lag(bound, default=0.0).over(bucket_window),
                "lower_count": lag(count, default=0).over(bucket_window),
                "requests": F.max(when(bound == infinity, count)).over(
                    histogram_window
                ),
                "has_finite_bound": F.min(bound).over(histogram_window) < infinity,
            }
        )
    )
    # Scale counts by 100 so the target rank is an integer and comparisons are exact.
    rank = col("requests") * percentile
    upper_rank = count * 100
    lower_rank = col("lower_count") * 100
    bucket_width = when(bound == infinity, 0.0).otherwise(bound - col("lower_bound"))
    estimate = col("lower_bound") + bucket_width * (rank - lower_rank) / (
        upper_rank - lower_rank
    )
    return buckets.filter(
        col("has_finite_bound")
        & (rank > 0)
        & (lower_rank < rank)
        & (rank <= upper_rank)
    ).select(*_PANEL_KEY, "requests", estimate.alias(f"p{percentile}_seconds"))
