"""Reconcile the fetch stream with the message stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, explode, lit

from threadtone import schemas
from threadtone.functions.times import time_bucket
from threadtone.operators.delivery import DELIVERY_TIMEOUT, confirm_deliveries
from threadtone.operators.items import fetch_succeeded
from threadtone.operators.skew import build_range_filter, salted_lookup_join
from threadtone.sources.batch_table import BatchTable, open_upsert_table
from threadtone.sources.storage import materialize
from threadtone.streaming.runner import StreamingJob

_EVENT_SCHEMA = f"item_id bigint, slot bigint, at timestamp, fetch_id bigint, {schemas.POSITION_SCHEMA}"
_RESULT_SCHEMA = "fetch_id bigint, item_id bigint, messages bigint, delivered boolean, first_sent_at timestamp"
_BUCKET_KEYS = ["item_id", "slot"]


class DeliveryCheckJob(StreamingJob):
    """Tracks how many messages confirm each successful fetch within ``deadline``.

    A stream-stream join would drop late rows and emit unconfirmed fetches only after the watermark passes. Instead,
    both sides are appended to one narrow event table, and each batch recomputes the fetches its events can affect.
    """

    def __init__(
        self,
        fetches: DataFrame,
        messages: DataFrame,
        output_dir: str,
        deadline: timedelta = DELIVERY_TIMEOUT,
    ):
        super().__init__(fetches.sparkSession, output_dir)
        self.fetches = fetches
        self.messages = messages
        self.deadline = deadline
        self._events = BatchTable(
            self.spark,
            f"{output_dir}/events",
            _EVENT_SCHEMA,
            sort_by=["slot", "at", "item_id"],
        )
        self._results = open_upsert_table(
            self.spark, f"{output_dir}/results", _RESULT_SCHEMA, ["fetch_id"]
        )

    def stream(self) -> DataFrame:
        key = col("msg_key").cast("string")
        item_id = key.try_cast("bigint")
        sent = self.messages.filter(item_id.cast("string") == key).select(
            item_id.alias("item_id"),
            col("sent_at").alias("at"),
            *schemas.POSITION_FIELDS,
        )
        fetched = self.fetches.filter(fetch_succeeded()).select(
            "item_id", col("fetched_at").alias("at"), "fetch_id"
        )
        return sent.unionByName(fetched, allowMissingColumns=True).withColumn(
            "slot", time_bucket("at", self.deadline)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._events.append(batch, batch_id)
        events = self._events.batches()
        bucket = col("slot")
        is_fetch = col("fetch_id").isNotNull()
        new_events = self._events.batch(batch_id)

        # An event can affect fetches in its own time bucket and the previous one. Recomputing those fetches also
        # requires the messages in the next bucket.
        buckets = materialize(
            new_events.select("item_id", bucket, explode(lit([-1, 0, 1])).alias("step"))
            .groupBy("item_id", (bucket + col("step")).alias("slot"))
            .agg(bool_or(col("step") <= 0).alias("is_revised"))
        )
        candidates = salted_lookup_join(
            events.filter(build_range_filter(buckets, "slot")),
            buckets,
            _BUCKET_KEYS,
            spread_by="at",
            how="inner",
        )
        fetches = candidates.filter(is_fetch & col("is_revised")).withColumnRenamed(
            "at", "fetched_at"
        )
        messages = candidates.filter(~is_fetch).select(
            *_BUCKET_KEYS, col("at").alias("sent_at"), *schemas.POSITION_FIELDS
        )
        self._results.append(
            confirm_deliveries(fetches, messages.distinct(), self.deadline), batch_id
        )

    def read(self) -> DataFrame:
        """Return the current delivery status of each fetch."""
        return self._results.read()
