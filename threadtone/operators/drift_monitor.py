"""Data drift monitoring for the archive: baseline selection, drift checks and alert aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    flatten,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    shiftright,
    sort_array,
    struct,
    timestamp_micros,
    when,
)

from threadtone.functions.times import HOUR, to_micros, time_bucket, utc_day
from threadtone.operators.drift_tests import (
    ALERT_SHARE,
    default_tests,
    ks_statistics,
    ks_test,
    value_counts,
    with_alert,
    with_ks_p_value,
)
from threadtone.operators.running import RunningAggregate
from threadtone.sources.storage import materialize

MONITORED_FEATURES = ("score", "num_comments", "sentiment_score")

_BATCH_KEY = ["run_id", "batch_id"]


def split_baseline_and_current(
    archive: DataFrame,
    features: Sequence[str] = MONITORED_FEATURES,
    dtype: str = "double",
) -> tuple[DataFrame, DataFrame]:
    """Return value counts for the first ``day`` (baseline) and later days (current), scanning the archive once."""
    counts = materialize(
        value_counts(
            archive.withColumn("day", utc_day("written_at")), ["day"], features, dtype
        )
    )
    first_day = lit(counts.agg(F.min("day")).first()[0])
    return counts.filter(col("day") == first_day).drop("day"), counts.filter(
        col("day") > first_day
    )


def check_against_baseline(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str],
    features: Sequence[str] = MONITORED_FEATURES,
    alert_threshold: float = ALERT_SHARE,
) -> DataFrame:
    """Test each sample in ``current`` against the ``baseline`` rows, using the ``features`` present in both.

    If there are no common features, return one row per sample with a null ``feature_name`` and no drift.
    """
    common_features = [
        name
        for name in features
        if name in baseline.columns and name in current.columns
    ]
    if common_features:
        expected = value_counts(baseline, [], common_features)
        observed = value_counts(current, by, common_features)
        results = ks_test(materialize(expected), materialize(observed), by)
    else:
        null_col_types = {
            "feature_name": "string",
            "statistic": "double",
            "p_value": "double",
        }
        null_cols = [
            lit(None).cast(dtype).alias(name) for name, dtype in null_col_types.items()
        ]
        results = current.groupBy(*by).agg(lit(False).alias("drifted"), *null_cols)
    report = results.select(
        *by, "feature_name", "statistic", col("p_value").alias("drift_score"), "drifted"
    )
    return with_alert(report, by, alert_threshold)


def batch_report(
    statistics: DataFrame, alert_threshold: float = ALERT_SHARE
) -> DataFrame:
    """Add drift scores, drift flags and alerts to per-batch KS statistics."""
    results = with_ks_p_value(statistics).withColumnsRenamed(
        {"current_rows": "batch_rows", "p_value": "drift_score"}
    )
    return with_alert(results, _BATCH_KEY, alert_threshold)


def batch_counts(
    archive: DataFrame, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Materialize the value counts of each batch. All checks reuse them, so the archive is read only once."""
    return materialize(value_counts(archive, _BATCH_KEY, features))


def get_baseline_counts(counts: DataFrame) -> DataFrame:
    """Filter ``batch_counts`` to the first batch of each run, which is the run's baseline."""
    first_batches = materialize(
        counts.groupBy("run_id").agg(F.min("batch_id").alias("batch_id"))
    )
    return counts.join(first_batches, _BATCH_KEY, "left_semi")


def check_batches(
    counts: DataFrame,
    baselines: DataFrame | None = None,
    alert_threshold: float = ALERT_SHARE,
    auto_select_tests: bool = False,
) -> DataFrame:
    """Test each batch in ``batch_counts`` against its run's baseline, returning one row per batch and feature.

    Uses Kolmogorov-Smirnov by default. With ``auto_select_tests``, the tests and columns follow ``default_tests``.
    """
    if baselines is None:
        baselines = materialize(get_baseline_counts(counts))
    results = (default_tests if auto_select_tests else ks_statistics)(
        baselines, counts, ["batch_id"], scope=["run_id"]
    )
    non_baseline = results.join(
        baselines, [*_BATCH_KEY, "feature_name"], "left_anti"
    ).select(results.columns)
    return (
        with_alert(non_baseline, _BATCH_KEY, alert_threshold)
        if auto_select_tests
        else batch_report(non_baseline, alert_threshold)
    )


def batch_records(report: DataFrame) -> DataFrame:
    """Aggregate the report into one self-contained record per batch, suitable for an alerting system."""
    details = sort_array(collect_list(struct("feature_name", "drifted", "drift_score")))
    return report.groupBy(*_BATCH_KEY, "drift_alert", "drift_share").agg(
        details.alias("details")
    )


def batch_verdicts(archive: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """Return one row per checked batch with its timestamp, drift share, alert flag, and tested and drifted features.

    If ``checks`` is omitted, the first batch of each run in ``archive`` is used as its baseline.
    """
    checks = check_batches(batch_counts(archive)) if checks is None else checks
    batch_times = archive.groupBy(*_BATCH_KEY).agg(
        F.max("written_at").alias("checked_at")
    )
    feature = col("feature_name")
    return (
        checks.groupBy(*_BATCH_KEY, "drift_share", "drift_alert")
        .agg(
            collect_list(feature).alias("tested_features"),
            sort_array(collect_list(when(col("drifted"), feature))).alias(
                "drifted_features"
            ),
        )
        .join(batch_times, _BATCH_KEY)
    )


def alert_episodes(drift_results: DataFrame) -> DataFrame:
    """Group each run's consecutive alerting batches into episodes, keyed by the next non-alerting batch."""
    next_non_alerting_batch = RunningAggregate(
        "next_calm",
        F.min,
        when(~col("drift_alert"), struct("batch_id", "checked_at")),
        by=["run_id"],
        order=[desc("batch_id")],
        block=-shiftright("batch_id", 16),
    )
    return (
        next_non_alerting_batch.add_to(materialize(drift_results))
        .filter("drift_alert")
        .groupBy("run_id", "next_calm")
        .agg(
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            count("*").alias("batches"),
            min_by("checked_at", "batch_id").alias("started_at"),
            col("next_calm.checked_at").alias("resolved_at"),
            F.max("drift_share").alias("peak_share"),
            sort_array(array_distinct(flatten(collect_set("drifted_features")))).alias(
                "features"
            ),
        )
        .drop("next_calm")
    )


def feature_status(drift_results: DataFrame) -> DataFrame:
    """Return each feature's hourly drift gauge from its first to last check, forward-filling hours without checks."""
    is_drifted = array_contains("drifted_features", col("feature_name"))
    hourly_checks = (
        drift_results.withColumn("feature_name", explode("tested_features"))
        .groupBy("feature_name", time_bucket("checked_at", HOUR).alias("checked_hour"))
        .agg(
            count("*").alias("checks"),
            count_if(is_drifted).alias("drifted_checks"),
            max_by(is_drifted, struct("checked_at", "batch_id", "run_id"))
            .cast("int")
            .alias("gauge"),
        )
    )
    checked_hour = col("checked_hour")
    fill_until = coalesce(
        lead(checked_hour).over(
            Window.partitionBy("feature_name").orderBy(checked_hour)
        )
        - 1,
        checked_hour,
    )
    count_cols = ("checks", "drifted_checks")
    return (
        hourly_checks.withColumn("held_until", fill_until)
        .withColumn("hour", explode(sequence(checked_hour, "held_until")))
        .select(
            timestamp_micros(col("hour") * to_micros(HOUR)).alias("hour_start"),
            "feature_name",
            *(
                when(col("hour") == checked_hour, col(name)).otherwise(0).alias(name)
                for name in count_cols
            ),
            "gauge",
        )
    )
