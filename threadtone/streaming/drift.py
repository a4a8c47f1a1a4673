"""Hourly drift detection for a stream of scored posts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, timestamp_micros, when

from threadtone.functions.times import HOUR, to_micros, time_bucket
from threadtone.operators.drift_monitor import MONITORED_FEATURES
from threadtone.operators.drift_tests import ALERT_SHARE, ks_test, value_counts
from threadtone.operators.skew import filter_by_keys
from threadtone.sources.batch_table import BatchTable, open_upsert_table
from threadtone.sources.storage import materialize
from threadtone.streaming.runner import StreamingJob

_VALUE_COUNT_SCHEMA = "feature_name string, value double, n bigint"


def _merge_value_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour", "feature_name", "value").agg(F.sum("n").alias("n"))


class HourlyDrift(StreamingJob):
    """Tests each hour of ``posts`` for drift against ``baseline``, which is stored on the first run and never updated.

    Value counts are stored per hour. Each batch adds to them and retests only the affected hours, so a late-arriving
    row updates the result for the hour it belongs to.
    """

    def __init__(
        self,
        posts: DataFrame,
        baseline: DataFrame,
        output_dir: str,
        features: Sequence[str] = MONITORED_FEATURES,
        alert_share: float = ALERT_SHARE,
    ):
        spark = posts.sparkSession
        super().__init__(spark, output_dir)
        self.posts = posts
        self.features = features
        self.alert_share = alert_share
        p_value_fields = ", ".join(f"{name}_p double" for name in features)
        report_schema = f"hour_start timestamp, row_count bigint, {p_value_fields}, drift_share double, drift_alert boolean"
        self._report = open_upsert_table(
            spark, f"{output_dir}/report", report_schema, ["hour_start"]
        )
        self._counts = BatchTable(
            spark,
            f"{output_dir}/counts",
            f"hour bigint, {_VALUE_COUNT_SCHEMA}",
            _merge_value_counts,
            ["hour"],
        )
        self._baseline = BatchTable(
            spark, f"{output_dir}/baseline", _VALUE_COUNT_SCHEMA
        )
        self._baseline.append(value_counts(baseline, [], features), batch_no=0)

    def stream(self) -> DataFrame:
        return self.posts.select(
            time_bucket("written_at", HOUR).alias("hour"), *self.features
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.append(value_counts(batch, ["hour"], self.features), batch_id)
        affected_counts = filter_by_keys(self._counts.read(), batch, ["hour"])
        drift_share = avg(col("drifted").cast("int"))
        p_values = [
            F.max(when(col("feature_name") == name, col("p_value"))).alias(f"{name}_p")
            for name in self.features
        ]
        hourly_report = (
            ks_test(self._baseline.read(), materialize(affected_counts), ["hour"])
            .groupBy(
                timestamp_micros(col("hour") * to_micros(HOUR)).alias("hour_start")
            )
            .agg(
                F.max("current_rows").alias("row_count"),
                *p_values,
                drift_share.alias("drift_share"),
                (drift_share > self.alert_share).alias("drift_alert"),
            )
        )
        self._report.append(hourly_report, batch_id)

    def read(self) -> DataFrame:
        """Return the latest drift result for each hour."""
        return self._report.read()
