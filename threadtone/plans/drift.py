"""Drift detection for post scores, comment counts and sentiment confidence in the archive."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.functions.posts import post_type
from threadtone.functions.times import utc_day
from threadtone.jobs.monitoring import monitor_drift
from threadtone.operators import drift_monitor, drift_tests
from threadtone.operators.messages import accepted_messages
from threadtone.sources.storage import create_scratch_dir
from threadtone.sources.tables import read_table


def _load_baseline_and_current(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return drift_monitor.split_baseline_and_current(
        read_table(spark, data_dir, "post_archive")
    )


def _load_batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift_monitor.batch_verdicts(read_table(spark, data_dir, "post_archive"))


def drift_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a drift report comparing each batch with the first batch of its consumer run."""
    return monitor_drift(
        read_table(spark, data_dir, "post_archive"), create_scratch_dir(spark, "drift")
    )


def drift_batch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per checked batch with its alert flag, share of drifted features and per-feature results."""
    counts = drift_monitor.batch_counts(read_table(spark, data_dir, "post_archive"))
    return drift_monitor.batch_records(drift_monitor.check_batches(counts))


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day with the first-day baseline using the Kolmogorov-Smirnov test."""
    return drift_tests.ks_test(*_load_baseline_and_current(spark, data_dir), ["day"])


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day with the first-day baseline using the normalized Wasserstein distance."""
    return drift_tests.wasserstein(
        *_load_baseline_and_current(spark, data_dir), ["day"]
    )


def drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day with the first-day baseline using the population stability index."""
    return drift_tests.population_stability_index(
        *_load_baseline_and_current(spark, data_dir), ["day"]
    )


def drift_default_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day with the first-day baseline, choosing each column's test by sample size and cardinality."""
    return drift_tests.with_alert(
        drift_tests.default_tests(
            *_load_baseline_and_current(spark, data_dir), ["day"]
        ),
        ["day"],
    )


def drift_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily labels, authors and post types with the first-day baseline using the Jensen-Shannon distance."""
    archive = read_table(spark, data_dir, "post_archive").withColumn(
        "post_type", post_type()
    )
    counts = drift_monitor.split_baseline_and_current(
        archive, ["sentiment_label", "author", "post_type"], "string"
    )
    return drift_tests.jensen_shannon(*counts, ["day"])


def drift_supplied_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each archive day with a baseline of raw topic posts on the monitored columns they share."""
    baseline = accepted_messages(
        read_table(spark, data_dir, "post_messages", spread=True)
    )
    current = read_table(spark, data_dir, "post_archive").withColumn(
        "day", utc_day("written_at")
    )
    return drift_monitor.check_against_baseline(baseline, current, ["day"])


def drift_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive drift alerts within each consumer run into episodes."""
    return drift_monitor.alert_episodes(_load_batch_verdicts(spark, data_dir))


def drift_feature_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly drift gauge for each feature."""
    return drift_monitor.feature_status(_load_batch_verdicts(spark, data_dir))
