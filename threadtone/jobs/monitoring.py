"""Jobs for metrics tracking, drift reports and the dashboard table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadtone.operators import drift_monitor
from threadtone.operators.dashboard import hourly_dashboard
from threadtone.operators.drift_monitor import MONITORED_FEATURES
from threadtone.operators.drift_tests import ALERT_SHARE
from threadtone.operators.tracking import RUN_SCHEMA, batch_runs
from threadtone.sources.batch_table import BatchTable, open_upsert_table
from threadtone.sources.storage import scratch_scope

_BASELINE_SCHEMA = (
    "run_id bigint, batch_id bigint, feature_name string, value double, n bigint"
)


def log_batches(scored: DataFrame, path: str, model_name: str) -> DataFrame:
    """Append a tracking run for each batch not yet in the metrics table at ``path``, and return the table."""
    table = BatchTable(scored.sparkSession, path, RUN_SCHEMA)
    if table.is_written():
        scored = scored.join(
            table.read().filter(col("name") == "batch_size"), "batch_id", "left_anti"
        )
    table.append(batch_runs(scored, model_name))
    return table.read()


@scratch_scope()
def monitor_drift(
    archive: DataFrame,
    output_dir: str,
    features: Sequence[str] = MONITORED_FEATURES,
    alert_share: float = ALERT_SHARE,
    choose_tests: bool = False,
) -> DataFrame:
    """Check each batch in ``archive`` for drift, upsert the results into the drift report and return the report.

    The first batch seen for a run is stored as its baseline, so later calls may pass only new batches. With
    ``choose_tests``, each feature's test is selected based on its data. That report has a different schema and is
    written to a separate table.
    """
    counts, baselines = _counts_and_baselines(
        archive, f"{output_dir}/baselines", features
    )
    checks = drift_monitor.check_batches(counts, baselines, alert_share, choose_tests)
    path = f"{output_dir}/chosen_tests" if choose_tests else f"{output_dir}/report"
    report = open_upsert_table(
        archive.sparkSession,
        path,
        checks.schema,
        ["run_id", "batch_id", "feature_name"],
    )
    report.append(checks)
    return report.read()


@scratch_scope()
def refresh_dashboard(log: DataFrame, archive: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the hours covered by the inputs into the dashboard table, and return the table.

    Each run's drift baseline is stored when first seen, so a rerun needs only the rows for the hours it refreshes.
    """
    checks = drift_monitor.check_batches(
        *_counts_and_baselines(archive, f"{output_dir}/baselines", MONITORED_FEATURES)
    )
    hourly_metrics = hourly_dashboard(
        log, archive, drift_monitor.batch_verdicts(archive, checks)
    )
    table = open_upsert_table(
        log.sparkSession, f"{output_dir}/hours", hourly_metrics.schema, ["hour_start"]
    )
    table.append(hourly_metrics)
    return table.read()


def _counts_and_baselines(
    archive: DataFrame, path: str, features: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    baselines = BatchTable(archive.sparkSession, path, _BASELINE_SCHEMA)
    counts = drift_monitor.batch_counts(archive, features)
    candidates = drift_monitor.get_baseline_counts(counts)
    if baselines.is_written():
        candidates = candidates.join(
            baselines.read(), ["run_id", "feature_name"], "left_anti"
        )
    baselines.append(candidates)
    return counts, baselines.read()
