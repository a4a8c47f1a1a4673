"""Message topics backed by Kafka or a Parquet directory, with a common interface for jobs."""

import hashlib
import uuid
from dataclasses import dataclass, field
from itertools import accumulate
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    current_timestamp,
    lit,
    map_entries,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    shiftright,
    split,
    xxhash64,
)

from threadtone import schemas
from threadtone.sources import storage
from threadtone.sources.tables import get_max_batch_bytes, stream_files
from threadtone.sources.versions import VersionedRecord

RECORD_SCHEMA = schemas.TABLE_SCHEMAS["post_messages"] + ", headers map<string, string>"

NUM_PARTITIONS = 12

# Number of low bits in monotonically_increasing_id that hold the row number within a task.
_ROW_BITS = 33


class Topic(Protocol):
    """Accepts rows of ``msg_key``, ``msg_value`` and ``headers``, and delivers them as ``RECORD_SCHEMA`` records.

    Messages with the same key share a partition. Their offsets increase across batches and, within a batch, follow the
    ``send_order`` column if present.
    """

    def stream(self) -> DataFrame:
        """Stream all records from the earliest offset, including those published later."""

    def publish(
        self, messages: DataFrame, publisher: str, batch_no: int | None = None
    ) -> None:
        """Publish a batch of messages, by default as a new batch from ``publisher``."""


@dataclass(frozen=True)
class ParquetTopic:
    """A topic backed by Parquet files.

    Offsets are assigned globally, so they have gaps within a partition, and no task has to process an entire partition
    or key. Publishing is idempotent per publisher and batch number.
    """

    spark: SparkSession
    path: str
    partitions: int = NUM_PARTITIONS

    def stream(self) -> DataFrame:
        return stream_files(
            self.spark, self.path, RECORD_SCHEMA, get_max_batch_bytes(self.spark)
        )

    def read(self) -> DataFrame:
        """Return all records published so far."""
        paths = [self.path] if storage.exists(self.spark, self.path) else []
        return self.spark.read.schema(RECORD_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )

    def publish(
        self, messages: DataFrame, publisher: str, batch_no: int | None = None
    ) -> None:
        publisher_dir = f"{self.path}/publisher-{hashlib.sha256(publisher.encode()).hexdigest()[:16]}"
        staging_dir = f"{publisher_dir}/_staged-{uuid.uuid4().hex}"
        target_dir = f"{publisher_dir}/{uuid.uuid4().hex if batch_no is None else format(batch_no, '012d')}"
        if not storage.exists(self.spark, target_dir):
            partition = pmod(xxhash64("msg_key"), lit(self.partitions)).alias(
                "partition_id"
            )
            records = self._with_offsets(messages).withColumn(
                "sent_at", current_timestamp()
            )
            columns = (
                partition,
                "msg_offset",
                "sent_at",
                "msg_key",
                "msg_value",
                "headers",
            )
            storage.write_parquet(records.select(*columns), staging_dir)
            storage.publish(self.spark, staging_dir, target_dir)

    def _with_offsets(self, messages: DataFrame) -> DataFrame:
        if "send_order" in messages.columns:
            messages = messages.repartitionByRange("send_order").sortWithinPartitions(
                "send_order"
            )
        df = storage.materialize(
            messages.withColumn("serial", monotonically_increasing_id())
        )
        task_id = shiftright("serial", _ROW_BITS).cast("int")
        sizes = dict(df.groupBy(task_id).count().collect())
        counts = (sizes.get(i, 0) for i in range(max(sizes, default=0)))
        base_offsets = split(
            lit(
                ",".join(
                    map(
                        str,
                        accumulate(counts, initial=self._reserve(sum(sizes.values()))),
                    )
                )
            ),
            ",",
        )
        return df.withColumn(
            "msg_offset",
            base_offsets.cast("array<bigint>")[task_id] + col("serial") % 2**_ROW_BITS,
        )

    def _reserve(self, count: int) -> int:
        """Reserve ``count`` unique offsets and return the first. Safe for concurrent publishers."""
        offset_log = VersionedRecord(self.spark, f"{self.path}/_offsets")
        while True:
            state = offset_log.latest() or {"next": 0, "partitions": self.partitions}
            if state["partitions"] != self.partitions:
                raise ValueError(
                    f"{self.path} has {state['partitions']} partitions, and keys must stay in theirs"
                )
            try:
                offset_log.advance(state | {"next": state["next"] + count + 1})
                return state["next"]
            except OSError:
                if offset_log.latest() in (None, state):
                    raise


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires the spark-sql-kafka connector."""

    spark: SparkSession
    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return from_kafka(
            self.spark.readStream.format("kafka")
            .options(**self._options(defaults))
            .load()
        )

    def publish(
        self, messages: DataFrame, publisher: str, batch_no: int | None = None
    ) -> None:
        if "send_order" in messages.columns:
            # Kafka preserves order only per producer, so send each key from a single task.
            messages = messages.repartition("msg_key").sortWithinPartitions(
                "send_order"
            )
        defaults = {"topic": self.name, "kafka.acks": "all"}
        to_kafka(messages).write.format("kafka").options(
            **self._options(defaults)
        ).save()

    def _options(self, defaults: dict[str, str]) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers} | defaults | self.options


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to ``RECORD_SCHEMA``, keeping the first value of any duplicate header key."""
    deduplicated_headers = F.filter(
        "headers",
        lambda header, i: array_position(col("headers.key"), header["key"]) == i + 1,
    )
    return records.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("sent_at"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        map_from_entries(deduplicated_headers)
        .cast("map<string, string>")
        .alias("headers"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema."""
    return messages.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        map_entries(col("headers").cast("map<string, binary>")).alias("headers"),
    )


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open a topic from a ``kafka://<servers>/<name>[?<connector option>=<value>&...]`` URL or a directory path."""
    if not location.startswith("kafka://"):
        return ParquetTopic(spark, location)
    url = urlsplit(location)
    if not url.netloc or not url.path.strip("/"):
        raise ValueError(f"expected kafka://<servers>/<name>, got {location}")
    return KafkaTopic(
        spark, url.netloc, url.path.strip("/"), dict(parse_qsl(url.query))
    )
