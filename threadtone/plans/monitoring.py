"""Request metrics, batch tracking and the dashboard table."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.jobs.monitoring import log_batches, refresh_dashboard
from threadtone.models.scorer import PRETRAINED_MODEL
from threadtone.operators import (
    drift_monitor,
    exposition,
    request_metrics,
    scrapes,
    tracking,
)
from threadtone.plans.serving import prediction_counts
from threadtone.sources.storage import create_scratch_dir
from threadtone.sources.tables import read_table


def dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly dashboard table of request rate, latency, sentiment and drift."""
    request_log_df, archive_df = (
        read_table(spark, data_dir, name) for name in ("request_log", "post_archive")
    )
    return refresh_dashboard(
        request_log_df, archive_df, create_scratch_dir(spark, "dashboard")
    )


def metrics_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics endpoint's counter, histogram and gauge samples after all input is processed."""
    drift_results_df = drift_monitor.batch_verdicts(
        read_table(spark, data_dir, "post_archive")
    )
    request_log_df = read_table(spark, data_dir, "request_log")
    return exposition.build_metric_samples(
        request_log_df, prediction_counts(spark, data_dir), drift_results_df
    )


def batch_tracking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log a tracking run for each archived batch, including the name of the model that scored it."""
    archive_df = read_table(spark, data_dir, "post_archive")
    return log_batches(
        archive_df, create_scratch_dir(spark, "tracking"), PRETRAINED_MODEL
    )


def tracking_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tracking metrics by consumer run, by day, by both and overall."""
    return tracking.rollup_metrics(read_table(spark, data_dir, "post_archive"))


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by endpoint, method and status code."""
    return request_metrics.request_counts(read_table(spark, data_dir, "request_log"))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative latency histogram for each endpoint and method."""
    return request_metrics.latency_histogram(read_table(spark, data_dir, "request_log"))


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly latency percentiles and the server error rate for each route."""
    return request_metrics.hourly_latency(read_table(spark, data_dir, "request_log"))


def scrape_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute request rates across all servers from scraped counters."""
    return scrapes.request_rate(read_table(spark, data_dir, "metric_samples"))


def scrape_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five-minute p95 latency across all servers from scraped histogram buckets."""
    return scrapes.latency_percentile(read_table(spark, data_dir, "metric_samples"))
