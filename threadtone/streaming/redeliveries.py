"""Deduplicate redelivered records in a stream, regardless of how late they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from threadtone.functions.times import MINUTE, time_bucket
from threadtone.operators.skew import filter_by_keys
from threadtone.schemas import POSITION_FIELDS
from threadtone.sources.batch_table import BATCH_NO, BatchTable


class DeduplicationStore:
    """Stores every integer ``key`` seen, with no expiry, bucketed by the minute of its ``time`` column.

    Duplicates share the same timestamp, so each batch is compared only against its own minute buckets and the cost
    does not grow with the stream's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = POSITION_FIELDS,
        time: str = "sent_at",
    ):
        self._key, self._time = list(key), time
        schema = ", ".join(f"{name} bigint" for name in (*key, "minute"))
        self._seen = BatchTable(spark, path, schema, sort_by=["minute", *key])

    def first_deliveries(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return one row per key not seen in an earlier batch. Replaying a batch returns the same rows."""
        self._seen.append(
            batch.select(
                *self._key, time_bucket(self._time, MINUTE).alias("minute")
            ).distinct(),
            batch_id,
        )
        deduplicated = batch.dropDuplicates(self._key)
        if batch_id == 0:
            return deduplicated
        previous_keys = self._seen.batches().filter(col(BATCH_NO) < batch_id)
        batch_keys = self._seen.batch(batch_id)
        duplicate_keys = filter_by_keys(
            previous_keys, batch_keys, [*self._key, "minute"]
        ).select(*self._key, BATCH_NO)
        # Avoid an anti-join: it would be pushed below the aggregation, sending all duplicates of a hot key to one task.
        return (
            deduplicated.join(duplicate_keys, self._key, "left")
            .filter(isnull(BATCH_NO))
            .drop(BATCH_NO)
        )
