"""Streaming job that tracks each post's cache residency intervals from cache writes."""

from pyspark.sql import DataFrame

from threadtone.operators.cache import compute_residency_intervals, unite_stays
from threadtone.sources.batch_table import BatchTable
from threadtone.streaming.runner import StreamingJob

WRITE_FIELDS = ("id", "written_at", "row_id", "score", "num_comments")

_RESIDENCY_SCHEMA = """id bigint, cached_from timestamp, expires_at timestamp, writes bigint,
    last_write struct<written_at: timestamp, row_id: bigint, score: bigint, num_comments: bigint>"""


class CacheStays(StreamingJob):
    """Appends each micro-batch's residency intervals to a table that merges overlapping intervals.

    A late write can thus bridge two intervals of any age without keeping every post in streaming state.
    """

    def __init__(self, writes: DataFrame, output_dir: str):
        super().__init__(writes.sparkSession, output_dir)
        self.writes = writes
        self._stays = BatchTable(
            self.spark, f"{output_dir}/stays", _RESIDENCY_SCHEMA, merge=unite_stays
        )

    def stream(self) -> DataFrame:
        return self.writes.select(*WRITE_FIELDS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._stays.append(compute_residency_intervals(batch_df), batch_id)

    def read(self) -> DataFrame:
        """Return all residency intervals, including open ones, with the score and comment count of their last write."""
        return self._stays.read().select(
            "id",
            "cached_from",
            "expires_at",
            "writes",
            "last_write.score",
            "last_write.num_comments",
        )
