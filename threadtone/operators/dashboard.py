"""Hourly aggregate table for the dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from threadtone.functions.posts import label_counts
from threadtone.functions.times import HOUR, utc_hour
from threadtone.operators.latest import last_per_key
from threadtone.operators.quantiles import exact_quantiles
from threadtone.operators.request_metrics import measured_requests
from threadtone.schemas import LABELS
from threadtone.sources.storage import materialize


def hourly_dashboard(
    request_log: DataFrame, archive: DataFrame, drift_results: DataFrame
) -> DataFrame:
    """Compute request rate, p95 latency, label counts and latest drift result for each hour with a request or post."""
    hour_col = "hour_start"
    label_cols = [label.lower() for label in LABELS]
    drift_cols = ["drift_share", "drift_alert", "drifted_features"]
    order_by = ["checked_at", "batch_id", "run_id"]

    requests = measured_requests(
        request_log, utc_hour("logged_at").alias(hour_col), "duration_s"
    )
    duration_counts = materialize(requests.groupBy(hour_col, "duration_s").count())
    request_counts = duration_counts.groupBy(hour_col).agg(
        F.sum("count").alias("requests")
    )
    latency = exact_quantiles(
        duration_counts, [hour_col], "duration_s", {"p95_seconds": 0.95}, "count"
    )
    post_counts = archive.groupBy(utc_hour("written_at").alias(hour_col)).agg(
        *label_counts()
    )
    latest_checks = last_per_key(
        drift_results.select(
            utc_hour("checked_at").alias(hour_col), *order_by, *drift_cols
        ),
        [hour_col],
        order_by,
    )
    request_rate = col("requests") / HOUR.total_seconds()
    return (
        request_counts.join(latency, hour_col, "left")
        .join(post_counts.join(latest_checks, hour_col, "left"), hour_col, "full")
        .fillna(0, ["requests", *label_cols])
        .select(
            hour_col,
            "requests",
            request_rate.alias("request_rate"),
            "p95_seconds",
            *label_cols,
            *drift_cols
        )
    )
