"""Streaming jobs that maintain only a serving cache: one with TTL eviction, and one rebuilt from a keyed topic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from threadtone.operators.cache import CACHE_TTL, get_latest_entries
from threadtone.operators.latest import get_max_timestamp
from threadtone.schemas import POSITION_FIELDS
from threadtone.sources.cache_store import CacheStore
from threadtone.sources.storage import materialize
from threadtone.streaming.posts import parse_valid_posts
from threadtone.streaming.runner import StreamingJob


class ExpiringCache(StreamingJob):
    """After every batch, ``cache`` holds exactly the posts written less than ``lifetime`` before the latest write.

    The latest write is always in the cache, so tracking event time needs no separate state. A redelivered or late
    write has no effect unless it is the latest for its post. Each batch costs one scan of the unexpired entries.
    """

    def __init__(
        self, messages: DataFrame, output_dir: str, lifetime: timedelta = CACHE_TTL
    ):
        if lifetime <= timedelta(0):
            raise ValueError("lifetime must be positive")
        super().__init__(
            messages.sparkSession,
            output_dir,
            frozen={"lifetime": str(lifetime.total_seconds())},
        )
        self.messages, self.lifetime = messages, lifetime
        self.cache = CacheStore(self.spark, f"{output_dir}/cache", ties=POSITION_FIELDS)

    def stream(self) -> DataFrame:
        return parse_valid_posts(self.messages).withColumnRenamed(
            "sent_at", "written_at"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(
            get_latest_entries(
                batch_df, ["written_at", *POSITION_FIELDS], self.lifetime
            )
        )
        if max_expiry := get_max_timestamp(
            updates.unionByName(self.cache.read(with_ties=True)), "expires_at"
        ):
            self.cache.upsert_and_sweep(updates, max_expiry - self.lifetime)


class CacheRebuildJob(StreamingJob):
    """Rebuilds ``cache`` from each post's highest-offset message. Timestamps are ignored and entries never expire."""

    def __init__(self, messages: DataFrame, output_dir: str):
        super().__init__(messages.sparkSession, output_dir)
        self.messages = messages
        self.cache = CacheStore(self.spark, f"{output_dir}/cache")

    def stream(self) -> DataFrame:
        order_cols = {
            "written_at": lit(None).cast("timestamp"),
            "row_id": col("msg_offset"),
        }
        return parse_valid_posts(self.messages).withColumns(order_cols)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.cache.upsert(get_latest_entries(batch_df), batch_id)
