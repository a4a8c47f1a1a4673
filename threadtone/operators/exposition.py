"""Build the samples served by the service's metrics endpoint, in the Prometheus text exposition format."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    concat_ws,
    desc,
    format_string,
    inline,
    lit,
    posexplode,
    regexp_replace,
    replace,
    struct,
    when,
)

from threadtone.operators.request_metrics import endpoint_counts, latency_histogram
from threadtone.operators.scrapes import LATENCY_BUCKETS, REQUEST_COUNTER


def _metric_sample(metric: str, value: Column | str, *labels: str) -> Column:
    def format_label(label: str) -> Column:
        escaped = regexp_replace(col(label).cast("string"), r'[\\"]', r"\\$0")
        return format_string(f'{label}="%s"', replace(escaped, lit("\n"), lit(r"\n")))

    return struct(
        lit(metric).alias("metric"),
        concat_ws(",", *map(format_label, sorted(labels))).alias("labels"),
        (col(value) if isinstance(value, str) else value).cast("double").alias("value"),
    )


def build_metric_samples(
    request_log: DataFrame, predictions: DataFrame, drift_results: DataFrame
) -> DataFrame:
    """Return one row per sample for the request counter, latency histogram, prediction counter and drift gauges.

    ``predictions`` holds hourly prediction counts. The gauges report the latest batch in ``drift_results``.
    """
    request_labels = ("endpoint", "method")
    bucket = _metric_sample(LATENCY_BUCKETS, "bucket_count", *request_labels, "le")
    totals = [
        _metric_sample(
            "api_request_latency_seconds_count", "total_count", *request_labels
        ),
        _metric_sample(
            "api_request_latency_seconds_sum", "total_seconds", *request_labels
        ),
    ]
    prediction_totals = predictions.groupBy(
        "model_name", col("sentiment_label").alias("label")
    ).agg(F.sum("predictions").alias("predictions"))
    latest_check = (
        drift_results.orderBy(*map(desc, ("checked_at", "batch_id", "run_id")))
        .limit(1)
        .select("*", posexplode("tested_features").alias("place", "feature_name"))
    )
    is_drifted = array_contains("drifted_features", col("feature_name"))
    feature_gauge = _metric_sample("feature_drift_detected", is_drifted, "feature_name")
    share_gauge = _metric_sample("data_drift_score", "drift_share")

    metric_families = [
        (
            endpoint_counts(request_log),
            array(
                _metric_sample(
                    REQUEST_COUNTER, "requests", *request_labels, "status_code"
                )
            ),
        ),
        (
            latency_histogram(request_log),
            when(col("le") == "+Inf", array(bucket, *totals)).otherwise(array(bucket)),
        ),
        (
            prediction_totals,
            array(
                _metric_sample(
                    "model_prediction_count_total", "predictions", "model_name", "label"
                )
            ),
        ),
        (
            latest_check,
            array_compact(array(feature_gauge, when(col("place") == 0, share_gauge))),
        ),
    ]
    return reduce(
        DataFrame.union, (df.select(inline(samples)) for df, samples in metric_families)
    )
