"""Consume post messages and write the archive, cache, tracking runs and drift reports."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from threadtone import schemas
from threadtone.functions.times import utc_day
from threadtone.models.scorer import Scorer
from threadtone.operators.cache import batch_stats, get_latest_entries
from threadtone.operators.drift_monitor import MONITORED_FEATURES, batch_report
from threadtone.operators.drift_tests import (
    default_tests,
    ks_statistics,
    value_counts,
    with_alert,
)
from threadtone.operators.latest import get_max_timestamp
from threadtone.operators.messages import parse_messages, encode_position
from threadtone.operators.tracking import RUN_SCHEMA, batch_runs
from threadtone.schemas import POSITION_FIELDS, POST_FIELDS, SENTIMENT_FIELDS
from threadtone.sources.archive import Archive
from threadtone.sources.batch_table import BatchTable
from threadtone.sources.cache_store import CacheOccupancy, CacheStore
from threadtone.sources.storage import materialize
from threadtone.streaming.posts import DELIVERY_FIELDS
from threadtone.streaming.redeliveries import DeduplicationStore
from threadtone.streaming.runner import StreamingJob

_ARCHIVE_SCHEMA = f"{schemas.POSITION_SCHEMA}, {schemas.TABLE_SCHEMAS['post_archive']}"
_QUARANTINE_SCHEMA = f"{schemas.POSITION_SCHEMA}, reason string, msg_value binary"
_BASELINE_SCHEMA = "feature_name string, value double, n bigint"
_DRIFT_SCHEMA = """run_id bigint, batch_id bigint, feature_name string, baseline_rows bigint, batch_rows bigint,
    statistic double, drift_score double, drifted boolean, drift_share double, drift_alert boolean"""


class Consumer(StreamingJob):
    """Validates and scores each message once, and writes all outputs from the same micro-batch.

    Invalid messages go to ``quarantine``. A message's ``sent_at`` is used as its write time, so a replayed batch
    writes to the same partitions. The first batch with posts becomes the drift baseline unless one was already
    supplied. The archive includes every ``post_archive`` column, so it is compatible with all readers of that table.

    If ``sweep_every`` is set, expired cache entries are evicted every ``sweep_every`` batches. If ``choose_tests`` is
    set, each column's drift test is selected based on its data instead of defaulting to Kolmogorov-Smirnov.
    """

    def __init__(
        self,
        messages: DataFrame,
        scorer: Scorer,
        output_dir: str,
        run_id: int = 1,
        sweep_every: int | None = None,
        choose_tests: bool = False,
    ):
        spark = messages.sparkSession
        super().__init__(spark, output_dir)
        self.messages = messages
        self.scorer = scorer
        self.run_id = run_id
        self.sweep_every = sweep_every
        self.choose_tests = choose_tests
        self.archive = Archive(spark, f"{output_dir}/archive", _ARCHIVE_SCHEMA)
        self.quarantine = BatchTable(
            spark, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA
        )
        self.cache = CacheStore(spark, f"{output_dir}/cache")
        self.stats = BatchTable(spark, f"{output_dir}/stats", schemas.STATS_SCHEMA)
        self.metrics = BatchTable(spark, f"{output_dir}/metrics", RUN_SCHEMA)
        self.baseline = BatchTable(spark, f"{output_dir}/baseline", _BASELINE_SCHEMA)
        self.drift = BatchTable(spark, f"{output_dir}/drift", _DRIFT_SCHEMA)
        self._deliveries = DeduplicationStore(spark, f"{output_dir}/deliveries")
        self._occupancy = CacheOccupancy(spark, f"{output_dir}/occupancy")

    def supply_baseline(self, df: DataFrame) -> None:
        """Store the monitored columns present in ``df`` as the drift baseline. A stored baseline is never replaced."""
        self.baseline.append(
            value_counts(
                df, [], [name for name in MONITORED_FEATURES if name in df.columns]
            ),
            0,
        )

    def stream(self) -> DataFrame:
        return self.messages.select(*DELIVERY_FIELDS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        id_columns = {
            "row_id": encode_position(),
            "run_id": lit(self.run_id).cast("long"),
            "batch_id": lit(batch_id).cast("long"),
        }
        parsed = parse_messages(self._deliveries.first_deliveries(batch, batch_id))
        # Only the quarantine table needs the raw payload.
        audit_columns = {
            "written_at": col("sent_at"),
            "msg_value": when(isnotnull("reason"), col("msg_value")),
        }
        records = materialize(
            self.scorer.score_posts(parsed).withColumns(id_columns | audit_columns)
        )
        posts = records.filter(col("reason").isNull()).select(
            *POSITION_FIELDS, *POST_FIELDS, *SENTIMENT_FIELDS, *id_columns, "written_at"
        )
        # The quarantine table is written first and for every batch, so its last batch id also detects a replay.
        is_replay = self.quarantine.last_batch() >= batch_id
        self.quarantine.append(records.filter(col("reason").isNotNull()), batch_id)
        if not posts.isEmpty():
            self.archive.append(
                self._not_yet_archived(posts, batch_id) if is_replay else posts
            )
            self.write_side_outputs(posts, batch_id)

    def write_side_outputs(self, posts: DataFrame, batch_id: int) -> None:
        """Update cache, stats, tracking and drift. They are independent, so their Spark jobs run concurrently."""
        writers: list[Callable] = [
            self._update_cache,
            self._record_stats,
            self._log_metrics,
            self._check_drift,
        ]
        with ThreadPoolExecutor(len(writers)) as pool:
            inherit_job_group = inheritable_thread_target(posts.sparkSession)
            futures = [
                pool.submit(
                    copy_context().run, inherit_job_group(writer), posts, batch_id
                )
                for writer in writers
            ]
        for future in futures:
            future.result()

    def _not_yet_archived(self, posts: DataFrame, batch_id: int) -> DataFrame:
        date_range = posts.agg(
            F.min(utc_day("written_at")), F.max(utc_day("written_at"))
        ).first()
        archived = self.archive.read(*date_range).filter(col("batch_id") == batch_id)
        return posts.join(archived, list(POSITION_FIELDS), "left_anti")

    def _update_cache(self, posts: DataFrame, batch_id: int) -> None:
        if self.sweep_every and (batch_id + 1) % self.sweep_every == 0:
            self.cache.upsert_and_sweep(
                get_latest_entries(posts), get_max_timestamp(posts, "written_at")
            )
        else:
            self.cache.upsert(get_latest_entries(posts))

    def _record_stats(self, posts: DataFrame, batch_id: int) -> None:
        self._occupancy.record(posts, batch_id)
        cached_count = self._occupancy.count_posts(
            get_max_timestamp(posts, "written_at")
        )
        stats = posts.groupBy("batch_id").agg(
            *batch_stats(), lit(cached_count).alias("total_posts_cached")
        )
        self.stats.append(stats, batch_id)

    def _log_metrics(self, posts: DataFrame, batch_id: int) -> None:
        self.metrics.append(batch_runs(posts, self.scorer.name), batch_id)

    def _check_drift(self, posts: DataFrame, batch_id: int) -> None:
        counts = value_counts(posts, ["run_id", "batch_id"], MONITORED_FEATURES)
        # The baseline is stored under batch_id + 1, reserving 0 for a supplied baseline.
        if self.baseline.last_batch() in (-1, batch_id + 1):
            self.baseline.append(counts, batch_id + 1)
        elif self.choose_tests:
            results = default_tests(
                self.baseline.read(), materialize(counts), ["run_id", "batch_id"]
            )
            self.drift.append(
                with_alert(results, ["batch_id"]).withColumnRenamed(
                    "current_rows", "batch_rows"
                ),
                batch_id,
            )
        else:
            statistics = ks_statistics(
                self.baseline.read(), materialize(counts), ["run_id", "batch_id"]
            )
            self.drift.append(batch_report(statistics), batch_id)
