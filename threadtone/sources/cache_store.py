"""The serving cache as a keyed table, and its occupancy history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, when

from threadtone import schemas
from threadtone.functions.times import time_bucket
from threadtone.operators.cache import CACHE_TTL, is_unexpired
from threadtone.operators.latest import last_per_key
from threadtone.sources.batch_table import BATCH_NO, BatchTable, open_upsert_table


class CacheStore:
    """Cache entries keyed by ``cache_key``. The latest expiry wins, with the ``ties`` columns as tie-breakers.

    Writes are therefore idempotent and may arrive out of order.
    """

    def __init__(
        self, spark: SparkSession, path: str, ties: Sequence[str] = ("row_id",)
    ):
        schema = ", ".join(
            [
                schemas.TABLE_SCHEMAS["cache_entries"],
                *(f"{name} bigint" for name in ties),
            ]
        )
        self._ties = ties
        self._table = open_upsert_table(
            spark, path, schema, ["cache_key"], ["expires_at", *ties]
        )

    def is_written(self) -> bool:
        """Return whether the cache has been written to."""
        return self._table.is_written()

    def read(self, with_ties: bool = False) -> DataFrame:
        """Return all entries, including expired ones."""
        return self._table.read() if with_ties else self._table.read().drop(*self._ties)

    def restore(self, snapshot: DataFrame) -> None:
        """Overwrite the cache with the entries in ``snapshot``."""
        self._table.replace(snapshot)

    def upsert(self, updates: DataFrame, batch_no: int | None = None) -> None:
        """Upsert ``updates``, which must have at most one row per key. The cost is independent of the cache size."""
        self._table.append(updates, batch_no)

    def sweep(self, as_of: datetime, snapshot: DataFrame | None = None) -> None:
        """Evict entries expired by ``as_of``, starting from ``snapshot`` if given, otherwise from the current cache."""
        self.restore(
            (self._table.read() if snapshot is None else snapshot).filter(
                is_unexpired(lit(as_of))
            )
        )

    def upsert_and_sweep(self, df: DataFrame, as_of: datetime) -> None:
        """Upsert ``df`` and evict expired entries in one rewrite, then delete this instance's superseded segments."""
        self.sweep(
            as_of,
            last_per_key(
                self._table.read().unionByName(df),
                ["cache_key"],
                ["expires_at", *self._ties],
            ),
        )
        self._table.release_superseded()

    def read_with_outcome(self) -> DataFrame:
        """Return all entries with their outcome in the last upsert: inserted, updated or kept."""
        batch = col(BATCH_NO)
        last_batch = self._table.last_batch()
        latest_entry = max_by(
            struct("entry", "expires_at", batch), struct("expires_at", batch)
        )
        outcome = (
            when(col("winner")[BATCH_NO] < last_batch, "kept")
            .when(col("existed"), "updated")
            .otherwise("inserted")
        )
        return (
            self._table.batches()
            .groupBy("cache_key")
            .agg(
                latest_entry.alias("winner"),
                bool_or(batch < last_batch).alias("existed"),
            )
            .select(
                "cache_key",
                "winner.entry",
                "winner.expires_at",
                outcome.alias("outcome"),
            )
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy("slot", "id").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


class CacheOccupancy:
    """Tracks the first and last write of each post in each TTL-sized time bucket.

    A lookback window of one TTL covers the end of one bucket and the start of the next, so these two writes determine
    exactly whether a post was cached at a given time. The cache itself cannot, because it keeps only the latest write.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "slot bigint, id bigint, first timestamp, last timestamp"
        self._spans = BatchTable(
            spark, path, schema, _merge_spans, sort_by=["slot", "id"]
        )

    def record(self, posts: DataFrame, batch_no: int | None = None) -> None:
        """Record a cache write for each post at its ``written_at`` timestamp."""
        writes = posts.select(
            time_bucket("written_at", CACHE_TTL), "id", "written_at", "written_at"
        )
        self._spans.append(
            _merge_spans(writes.toDF("slot", "id", "first", "last")), batch_no
        )

    def count_posts(self, as_of: datetime) -> int:
        """Count posts with an unexpired write at or before ``as_of``. Only the files of two buckets are read."""
        spans = self._spans.batches().filter(
            (col("first") <= lit(as_of)) & (col("last") > lit(as_of - CACHE_TTL))
        )
        return spans.select("id").distinct().count()
